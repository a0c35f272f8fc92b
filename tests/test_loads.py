"""Typed snapshot copies, the sliced task load and the CSV export."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crmscope.operators import radar
from crmscope.plans import jobs
from crmscope.sources import csv_export, incremental, typed_copy
from crmscope.sources.snapshot import SCHEMAS, read_table
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows


def test_snapshot_load_stats_and_copies(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "copy")
    stats = typed_copy.snapshot_load(spark, odd, out)
    assert_same_rows(spark_rows(stats), duck_rows(duck_for(odd), typed_copy.SNAPSHOT_LOAD_SQL))
    copy = spark.read.parquet(os.path.join(out, "accounts"))
    assert dict(copy.dtypes)["Scan_Package_End_Date"] == "date"
    assert copy.count() == read_table(spark, odd, "accounts").count()
    again = typed_copy.snapshot_load(spark, odd, out + "_again")
    assert_same_rows(spark_rows(again), spark_rows(stats))


def test_snapshot_load_bad_dates_rule(spark):
    # Made-up date texts: '2024-1-5' and 'TBD' are bad, 'NaT' and '' are missing, a time suffix is fine.
    rows = [("2024-1-5",), ("TBD",), ("NaT",), ("",), (None,), ("2024-01-05T10:00:00.000Z",), ("2024-02-30",)]
    df = spark.createDataFrame(rows, "d string")
    got = df.select(typed_copy.bad_date_count(("d",)).alias("bad")).agg(F.sum("bad")).first()[0]
    assert got == 3


def test_incremental_load_resumes_without_loss_or_repeats(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "target")
    rows = read_table(spark, odd, "tasks")
    want = duck_rows(duck_for(odd), incremental.INCREMENTAL_TASK_LOAD_SQL)
    partial = incremental.load_in_slices(spark, rows, "Id", target, 10, stop_after=3)
    assert partial.count() == partial.select("Id").distinct().count()
    # A run stopped in the middle of slice 3 leaves an unrecorded attempt; readers ignore it.
    rows.limit(5).write.parquet(os.path.join(target, "data", "slice=3", "attempt=interrupted"))
    assert incremental.read_target(spark, target, SCHEMAS["tasks"]).count() == partial.count()
    final = incremental.load_in_slices(spark, rows, "Id", target, 10)
    assert_same_rows(spark_rows(final), want)
    again = incremental.load_in_slices(spark, rows, "Id", target, 10)
    assert_same_rows(spark_rows(again), want)


def test_csv_export_round_trip(spark, odd):
    call_list = jobs.upgrade_call_list(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    back = csv_export.export_csv(call_list, folder)
    assert_same_rows(spark_rows(back), spark_rows(call_list))
    assert_same_rows(spark_rows(back), duck_rows(duck_for(odd), radar.UPGRADE_CALL_LIST_SQL))
    with open([os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(radar.CALL_LIST_COLUMNS)


def test_csv_export_keeps_empty_text_and_nulls_apart(spark):
    # Made-up rows: an empty street must come back empty, a missing one as NULL.
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "x, y")], "id string, street string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    assert_same_rows(spark_rows(csv_export.export_csv(df, folder)), spark_rows(df))


def test_csv_export_writes_one_line_per_row(spark):
    # Made-up streets with line breaks, quotes and backslashes, also side by side.
    streets = ["1 Main St\nSuite 2", "a\r\nb", 'say "hi", then', "C:\\new\\road", "\\", "\\\n\\n", 'x\\"', "\n", "", None]
    df = spark.createDataFrame(list(enumerate(streets)), "id int, street string").coalesce(1)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    assert_same_rows(spark_rows(csv_export.export_csv(df, folder)), spark_rows(df))
    written = [open(os.path.join(folder, f), newline="").read() for f in os.listdir(folder) if f.endswith(".csv")]
    assert written[0].count("\n") == len(streets) + 1 and "\r" not in written[0]


def test_load_of_a_table_that_grows_between_stops(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, target = os.path.join(folder, "tasks.parquet"), os.path.join(folder, "target")

    def load(stop_after=None):
        rows = spark.read.schema("Id string").parquet(source)
        return sorted(r["Id"] for r in incremental.load_in_slices(spark, rows, "Id", target, 10, stop_after).collect())

    ids = [f"{i:05d}" for i in range(2000)]
    os.makedirs(source)
    _write_ids(ids[500:1000], os.path.join(source, "b.parquet"))
    assert load(stop_after=3) == ids[500:650]
    _write_ids(ids[:500], os.path.join(source, "a.parquet"))  # a new file that sorts first
    _write_ids(ids[500:], os.path.join(source, "b.parquet"))  # the first file again, with more rows
    assert load() == ids
    assert load() == ids


def _write_ids(ids, path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"Id": ids}), path)


def test_slices_follow_stored_order_across_files(spark, sf001):
    import pyarrow.parquet as pq

    from crmscope.sources.snapshot import SCHEMAS

    table = pq.read_table(os.path.join(sf001, "tasks.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"), row_group_size=500)
    rows = spark.read.schema(SCHEMAS["tasks"]).parquet(folder)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "target")
    first = incremental.load_in_slices(spark, rows, "Id", target, 10, stop_after=1)
    ids = table.column("Id").to_pylist()
    assert sorted(r["Id"] for r in first.select("Id").collect()) == sorted(set(ids[: n // 10]))
    second = incremental.load_in_slices(spark, rows, "Id", target, 10, stop_after=1)
    assert sorted(r["Id"] for r in second.select("Id").collect()) == sorted(set(ids[: 2 * n // 10]))
