"""Loading a table into a target keyed by Id in slices, so a stop and restart neither loses nor repeats a row.

The input is cut into consecutive slices in stored order (file, then row
position inside the file). The cuts are written down once, so a restart
goes on with the same slices however the table has grown meanwhile; files
that were added or replaced since then are cut into further slices. Each
slice is merged into the target: rows whose Id the target already holds are
left out (copies share an Id and are identical, so nothing needs updating).
A slice is written to a fresh attempt folder and only then recorded as
finished; readers see finished attempts only. A stop during a slice leaves an
unrecorded attempt that nobody reads, and the restart redoes that slice; a
stop after a slice resumes at the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.sources.snapshot import exists

FILES = "file string, size long, modified timestamp"
CUTS = "slice int, first_file string, first_row long, last_file string, end_row long"


def _cut(files: list[Row], slices: int, number: int) -> list[tuple]:
    """Consecutive slices, numbered from ``number``, over files listed in order with their row counts."""
    total = sum(f["n"] for f in files)
    starts = [i * total // slices for i in range(slices)]
    cuts, passed, at = [], 0, 0
    for start, end in zip(starts, [*starts[1:], total]):
        if start == end:
            continue
        while passed + files[at]["n"] <= start:
            passed, at = passed + files[at]["n"], at + 1
        first = (files[at]["file"], start - passed)
        while passed + files[at]["n"] < end:
            passed, at = passed + files[at]["n"], at + 1
        cuts.append((number + len(cuts), *first, files[at]["file"], end - passed))
    return cuts


def planned_slices(rows: DataFrame, target: str, slices: int) -> list[Row]:
    """All slices of the load in order, after cutting files that no earlier call has seen in their present form.

    One entry per new file passes through the driver, never rows.
    """
    spark = rows.sparkSession
    seen, plan = f"{target}/files", f"{target}/plan"
    meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("modified")]
    files = rows.select(*meta).groupBy("file", "size", "modified").agg(F.count(F.lit(1)).alias("n"))
    if exists(spark, seen):
        files = files.join(spark.read.schema(FILES).parquet(seen), ["file", "size", "modified"], "left_anti")
    new = files.orderBy("file").collect()
    earlier = []
    if exists(spark, plan):
        earlier = spark.read.schema(CUTS).parquet(plan).orderBy("slice").collect()
    if new:
        load = uuid.uuid4().hex
        cuts = _cut(new, slices, earlier[-1]["slice"] + 1 if earlier else 0)
        # A stop between the two writes only cuts these files again; their rows are merged by key.
        spark.createDataFrame(cuts, CUTS).coalesce(1).write.parquet(f"{plan}/load={load}")
        spark.createDataFrame([(f["file"], f["size"], f["modified"]) for f in new], FILES).write.parquet(
            f"{seen}/load={load}")
        earlier += [Row(slice=c[0], first_file=c[1], first_row=c[2], last_file=c[3], end_row=c[4]) for c in cuts]
    return earlier


def slice_rows(rows: DataFrame, cut: Row) -> DataFrame:
    """The rows of one slice; Spark opens only files within its bounds."""
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return rows.where(file.between(cut["first_file"], cut["last_file"])).where(
        ((file != cut["first_file"]) | (row >= cut["first_row"])) & ((file != cut["last_file"]) | (row < cut["end_row"]))
    ).select(*rows.columns)


def _finished_slices(spark: SparkSession, target: str) -> DataFrame | None:
    marks = f"{target}/finished"
    if not exists(spark, marks):
        return None
    return spark.read.parquet(marks).select("slice", "attempt").distinct()


def read_target(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows of the finished slice attempts of a target (empty before the first slice)."""
    done = _finished_slices(spark, target)
    if done is None:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(T.StructType(schema.fields + [
        T.StructField("slice", T.IntegerType()), T.StructField("attempt", T.StringType())
    ])).parquet(f"{target}/data")
    return data.join(F.broadcast(done), ["slice", "attempt"], "left_semi").select(*schema.fieldNames())


def load_in_slices(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    target: str,
    slices: int = 10,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge ``rows`` into ``target`` slice by slice (insert new keys only); return the target's rows.

    ``stop_after`` ends the run after that many newly finished slices, the way
    an operator would stop the job; calling again resumes.
    """
    schema = rows.schema
    spark.sparkContext.setJobDescription(f"slice load into {target}")
    cuts = planned_slices(rows, target, slices)
    done = _finished_slices(spark, target)
    finished = {r["slice"] for r in done.select("slice").collect()} if done is not None else set()
    for cut in [c for c in cuts if c["slice"] not in finished][:stop_after]:
        i, attempt = cut["slice"], uuid.uuid4().hex
        present = read_target(spark, target, schema).select(key)
        new_rows = slice_rows(rows, cut).distinct().join(present, key, "left_anti")
        new_rows.write.parquet(f"{target}/data/slice={i}/attempt={attempt}")
        spark.createDataFrame([(i, attempt)], "slice int, attempt string").write.parquet(
            f"{target}/finished/mark={i}-{attempt}"
        )
    return read_target(spark, target, schema)


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

# The finished task target holds one row per distinct task (copies share an Id and are identical).
INCREMENTAL_TASK_LOAD_SQL = "SELECT DISTINCT * FROM tasks"
