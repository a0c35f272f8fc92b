"""Cases without a callback in time, each reported once when its time is up.

Every open case waits in keyed state with a timer at its due time. Timers run
on a clock that only moves when the job is told what time it is, so cases that
arrive late are never dropped, and the last ones need no later case to be reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crmscope.functions.columns import utc_day_end
from crmscope.plans.storage import state_path
from crmscope.sources.snapshot import SCHEMAS, table_path
from crmscope.streaming.runner import read_stream, run_keyed_aggregate

OVERDUE_SCHEMA = T.StructType(
    [T.StructField("case_id", T.StringType()), T.StructField("account_id", T.StringType()),
     T.StructField("priority", T.StringType()), T.StructField("due_at", T.TimestampType())]
)
WAITING = "account_id string, priority string, due long, reported boolean"  # due in microseconds


def _wait(key: tuple[str], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a case until its due time has passed, then report it; copies of a case are ignored."""
    if state.hasTimedOut:
        account_id, priority, due, _ = state.get
    else:
        first = next(rows).iloc[0]
        for _ in rows:  # all must be read
            pass
        if key[0] is None:  # the clock itself
            return
        if state.exists:
            account_id, priority, due, reported = state.get
            if not reported:
                state.setTimeoutTimestamp(due // 1000)
            return
        account_id, priority, due = first["account_id"], first["priority"], int(first["due"])
        if due // 1000 >= state.getCurrentWatermarkMs():
            state.update((account_id, priority, due, False))
            state.setTimeoutTimestamp(due // 1000)
            return
    state.update((account_id, priority, due, True))
    yield pd.DataFrame({"case_id": [key[0]], "account_id": [account_id], "priority": [priority], "due": [due]})


def overdue_callbacks_stream(spark: SparkSession, cases_path: str, hours: int = 4, as_of: str = "2026-03-25",
                             checkpoint: str | None = None) -> DataFrame:
    """Cases whose callback was not made within ``hours``, as known at the end of the UTC day ``as_of``.

    Calling this again goes on where the last call stopped; with a later ``as_of`` it also reports the cases
    that were still waiting.
    """
    job = f"overdue_callbacks_{hours}h"
    root = checkpoint or state_path(spark, job, cases_path)
    ticks = f"{root}/clock"
    spark.range(1).select(utc_day_end(as_of).alias("clock")).write.mode("append").parquet(ticks)
    due = F.unix_micros("CreatedDate") + hours * 3_600_000_000
    late = read_stream(spark, cases_path, SCHEMAS["cases"]).select(
        F.col("Id").alias("case_id"), F.col("AccountId").alias("account_id"), F.col("Priority").alias("priority"),
        due.alias("due"), F.lit(None).cast("timestamp").alias("clock"), F.unix_micros("X1st_Callback_Time").alias("called"),
    ).where(F.col("called").isNull() | (F.col("called") > F.col("due"))).drop("called")
    clock = spark.readStream.schema("clock timestamp").parquet(ticks)
    reports = (
        late.unionByName(clock, allowMissingColumns=True).withWatermark("clock", "0 seconds")
        .groupBy("case_id").applyInPandasWithState(
            _wait, "case_id string, account_id string, priority string, due long", WAITING, "update",
            GroupStateTimeout.EventTimeTimeout)
        .select("case_id", "account_id", "priority", F.timestamp_micros("due").alias("due_at"))
    )
    found = run_keyed_aggregate(spark, job, cases_path, reports, ["case_id"], ["account_id", "priority", "due_at"],
                                OVERDUE_SCHEMA, root)
    return found.where(F.col("due_at") < utc_day_end(as_of))


def overdue_callbacks_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the callback watch over a snapshot's cases (resumes from its checkpoint)."""
    return overdue_callbacks_stream(spark, table_path(base, "cases"))


# The same result in DuckDB SQL, for the tests.
OVERDUE_CALLBACKS_STREAM_SQL = """SELECT Id AS case_id, AccountId AS account_id, Priority AS priority,
  timezone('UTC', CreatedDate) + INTERVAL 4 HOUR AS due_at FROM cases
WHERE timezone('UTC', CreatedDate) + INTERVAL 4 HOUR < TIMESTAMP '2026-03-26'
  AND coalesce(X1st_Callback_Time > CreatedDate + INTERVAL 4 HOUR, true)"""
