"""Running keyed streaming aggregates to a durable, restartable result.

A stream job is: file stream over an export table -> optional de-duplication
on the record Id -> ``groupBy(keys).agg(...)`` in update mode. Each
micro-batch's updated rows are appended to an epoch log
(``<sink>/batch=<id>/attempt=<uuid>``); the current result is, per key, the
row of the latest batch. Restart safety comes from two facts:

* Spark replays an unfinished micro-batch with the same id and the same data
  after a restart (checkpointed offsets and state), so its rows are the same
  values again; several attempts of one batch are therefore interchangeable.
* Nothing is ever deleted or overwritten: a replay writes a new attempt
  folder, and a batch that already has a finished attempt is skipped.

New files are added to the result. Once a file that was read before has been
replaced or removed, the job starts anew in a folder of its own, so the result
always covers the table as it is.

State (seen Ids, running aggregates) lives in the state store; with the
RocksDB provider it is kept on executor disk and checkpointed to the shared
folder, so it is not bounded by executor memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.plans.storage import state_path
from crmscope.sources.snapshot import exists


def stream_source_path(path: str) -> str:
    """File streams read folders; a single-file table is read through a one-file glob."""
    return path if path.endswith("/") or "." not in path.rsplit("/", 1)[-1] else f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Read parquet files as a stream, oldest first, about ``bytes_per_batch`` bytes per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(stream_source_path(path))
    )


def current_run(spark: SparkSession, root: str, source: str) -> str:
    """The job's folder for the input as it is: the last one, or a new one if a file read before has changed."""
    version = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").load(source).select(*version)
    log, run = f"{root}/inputs", 0
    if exists(spark, log):
        seen = spark.read.schema("path string, length long, modificationTime timestamp, run int").parquet(log)
        run = seen.agg(F.max("run")).first()[0] or 0
        if not seen.where(F.col("run") == run).join(files, version, "left_anti").isEmpty():
            run += 1
    files.withColumn("run", F.lit(run)).write.parquet(f"{log}/start={uuid.uuid4().hex}")
    return f"{root}/run={run}"


def _finished(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")) for st in fs.listStatus(p))


def epoch_log_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's updated rows as a new attempt of that batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{sink}/batch={batch_id}"
        if _finished(spark, folder):
            return
        batch.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str],
                   schema: T.StructType) -> DataFrame:
    """Current result from the epoch log: per key, the values written by the latest batch."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(sink)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def run_keyed_aggregate(
    spark: SparkSession,
    job: str,
    source: str,
    updates: DataFrame,
    keys: list[str],
    values: list[str],
    schema: T.StructType,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run ``updates`` (a streaming aggregate keyed by ``keys``) until it has caught up; return the result.

    The checkpoint and epoch log sit in a stable folder derived from the job
    name and the source path, so calling this again resumes where the last
    run stopped: new files are processed, old ones are not counted twice.
    """
    root = current_run(spark, checkpoint or state_path(spark, job, source), source)
    sink = f"{root}/result"
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(epoch_log_writer(sink))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .queryName(f"{job}_{uuid.uuid4().hex[:8]}")
        .start()
    )
    query.awaitTermination()
    return latest_per_key(spark, sink, keys, values, schema)
