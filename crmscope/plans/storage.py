"""Where jobs keep durable output and restart state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``: reliable checkpoints, written result tables, stream
checkpoints and load progress. Result tables get a fresh folder per run and
nothing is ever deleted, so a re-run never races a reader of the last one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from crmscope.sources.snapshot import exists

APP_FOLDER = "crmscope"
# Version of the restart-state layout (stream checkpoints, slice logs, notes on stored tables). A stream's checkpoint only fits
# the query that wrote it, so a change to a stateful job's query bumps this and starts fresh state.
STATE_LAYOUT = "5"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; also registers it for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(for example an object-store or HDFS path)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def app_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), APP_FOLDER, *parts])


def fingerprint(*values: str) -> str:
    """Short stable name for a set of inputs (e.g. the snapshot folder a stream reads)."""
    return hashlib.sha1("\x00".join(values).encode()).hexdigest()[:12]


def state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for a job's restart state over the given inputs (and the current state layout)."""
    return app_path(spark, "state", job, fingerprint(*inputs, STATE_LAYOUT))


def run_path(spark: SparkSession, name: str) -> str:
    """Fresh folder for one run's output of ``name``."""
    return app_path(spark, "tables", name, uuid.uuid4().hex)


def _inputs_path(spark: SparkSession, name: str, sources: list[str]) -> str:
    """Stable folder for what was made of some tables as they are now; any changed file gives another one."""
    files = spark.read.format("binaryFile").load(sources).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    return state_path(spark, name, *sources, *map(str, state))


def remember(spark: SparkSession, name: str, sources: list[str], path: str) -> None:
    """Note that the finished ``path`` holds what ``name`` stands for, made of ``sources`` as they are now."""
    note = spark.range(0, 1, 1, 1).select(F.lit(path).alias("path"))
    note.write.mode("append").parquet(_inputs_path(spark, name, sources))


def recall(spark: SparkSession, name: str, sources: list[str]) -> str | None:
    """A path noted by ``remember`` for the same unchanged sources, or None."""
    notes = _inputs_path(spark, name, sources)
    return spark.read.schema("path string").parquet(notes).first()[0] if exists(spark, notes) else None


def store_keyed(df: DataFrame, name: str, key: str, buckets: int | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed and sorted by ``key`` and return it read back.

    Bucketing lays rows of one key into one file per bucket, so later joins and
    aggregations on ``key`` read the table without another shuffle. Reading
    back also cuts the lineage: a lost executor recomputes from the files.
    Every run makes a table of its own, so neither a failed run nor one over
    another snapshot touches what an earlier run stored.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    path = path or run_path(spark, name)
    table = f"{APP_FOLDER}_{name}_{path.rsplit('/', 1)[1]}"
    # Hash-partitioning by the key first puts each bucket in one task, so the write makes one file per
    # bucket instead of one per bucket per task.
    (
        df.repartition(n, key).write.format("parquet")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet in a fresh run folder and return it read back."""
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def store_sorted(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Write ``df`` ordered by ``keys`` and return it read back.

    Readers of one key skip the other files by their statistics. Unlike with buckets, the rows of a
    key that holds much of the table are spread over many files, as long as further keys tell them apart.
    There are as many files as the session names parts for a shuffle: merged up to a compressed size, rows
    in order would be too many for one task to sort in memory.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return store(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys), name)
