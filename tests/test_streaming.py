"""Streaming jobs: final results equal a batch aggregate, also across stops, restarts and new files."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from crmscope.streaming import jobs as streams
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows

CASES = {
    "tasks": (streams.touch_counts_stream, streams.TOUCH_COUNTS_STREAM_SQL),
    "field_history": (streams.field_change_stream, streams.FIELD_CHANGE_STREAM_SQL),
    "email_sends": (streams.email_sends_stream, streams.EMAIL_SENDS_STREAM_SQL),
    "contact_metrics": (streams.contact_engagement_stream, streams.CONTACT_ENGAGEMENT_STREAM_SQL),
}


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows, in stored order, as ``parts`` consecutive parquet files."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("table", sorted(CASES))
def test_stream_matches_batch_over_odd_snapshot(spark, odd, table):
    job, sql = CASES[table]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = job(spark, os.path.join(odd, f"{table}.parquet"), checkpoint=os.path.join(scratch, "state"))
    assert_same_rows(spark_rows(got), duck_rows(duck_for(odd), sql))


@pytest.mark.parametrize("table", sorted(CASES))
def test_stream_restart_and_new_files(spark, sf001, table):
    job, sql = CASES[table]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(scratch, "staged")
    live = os.path.join(scratch, "input")
    os.makedirs(staged)
    os.makedirs(live)
    files = _split(os.path.join(sf001, f"{table}.parquet"), staged, 3)
    state = os.path.join(scratch, "state")

    def publish(i: int) -> None:
        os.link(files[i], os.path.join(live, os.path.basename(files[i])))

    def expected():
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{live}/*.parquet')")
        return duck_rows(con, sql)

    publish(0)
    publish(1)
    first = spark_rows(job(spark, live + "/", checkpoint=state))
    assert_same_rows(first, expected())
    # A restart with nothing new gives the same result; a new file is added to it, not recounted.
    assert_same_rows(spark_rows(job(spark, live + "/", checkpoint=state)), first)
    publish(2)
    assert_same_rows(spark_rows(job(spark, live + "/", checkpoint=state)), expected())


def test_stream_starts_anew_when_a_file_was_replaced(spark, sf001):
    job, sql = CASES["contact_metrics"]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, state = os.path.join(scratch, "contact_metrics.parquet"), os.path.join(scratch, "state")
    table = pq.read_table(os.path.join(sf001, "contact_metrics.parquet"))
    for rows in (table.slice(0, 100), table):
        pq.write_table(rows, path)
        assert_same_rows(spark_rows(job(spark, path, checkpoint=state)), duck_rows(duck_for(scratch), sql))


def test_many_small_files_take_few_batches(spark, sf001):
    job, sql = CASES["contact_metrics"]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live, state = os.path.join(scratch, "input"), os.path.join(scratch, "state")
    os.makedirs(live)
    _split(os.path.join(sf001, "contact_metrics.parquet"), live, 40)
    assert_same_rows(spark_rows(job(spark, live + "/", checkpoint=state)), duck_rows(duck_for(sf001), sql))
    assert len(os.listdir(os.path.join(state, "run=0", "result"))) <= 3
