"""Merged copies of a snapshot keep every record, name survivors only, and have nothing left to merge."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crmscope.operators import merge
from crmscope.plans import jobs
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows


def with_double_entries(spark, source):
    """A snapshot like ``source`` in which, for the test, every third account was given the name and city of the one before."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name != "accounts.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    accounts = pq.read_table(os.path.join(source, "accounts.parquet")).to_pylist()
    for i in range(2, len(accounts), 3):
        accounts[i] |= {"Name": f"  {accounts[i - 1]['Name'].upper()}", "BillingCity": "Bonn"}
        accounts[i - 1]["BillingCity"] = "bonn "
    schema = pq.read_schema(os.path.join(source, "accounts.parquet"))
    pq.write_table(pa.Table.from_pylist(accounts, schema), os.path.join(folder, "accounts.parquet"))
    return folder


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_copies_of_a_snapshot(spark, request, snapshot):
    source = with_double_entries(spark, request.getfixturevalue(snapshot))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "merged")
    result = jobs.merge_clinics(spark, source, folder)
    assert_same_rows(spark_rows(result), duck_rows(duck_for(source), merge.CLINIC_MERGE_SQL))
    merged = result.collect()
    gone = {r["account_id"] for r in merged}
    assert gone and not gone & {r["survivor_id"] for r in merged} and sum(r["records"] for r in merged) > 0
    for name, columns in merge.REFERENCES.items():
        before, after = (spark.read.parquet(f"{base}/{name}.parquet") for base in (source, folder))
        assert after.schema == before.schema
        assert after.count() == before.count() - (len(gone) if name == "accounts" else 0)
        for c in columns:
            assert after.where(F.col(c).isin(*gone)).isEmpty()
        others = [c for c in before.columns if c not in (*columns, merge.LISTED)]
        kept = before.where(~F.col("Id").isin(*gone)) if name == "accounts" else before
        assert kept.select(*others).exceptAll(after.select(*others)).isEmpty()
    assert spark.read.parquet(f"{folder}/accounts.parquet").where("Id = ParentId").isEmpty()
    again = folder + "-again"
    assert jobs.merge_clinics(spark, folder, again).isEmpty()
    for name in merge.REFERENCES:
        first, second = (spark.read.parquet(f"{base}/{name}.parquet") for base in (folder, again))
        assert first.exceptAll(second).isEmpty()


def test_lists_of_ids_are_rewritten(spark):
    old, new, other = "001AAAAAAAAAAAAxyz", "001BBBBBBBBBBBBxyz", "001CCCCCCCCCCCCxyz"
    accounts = spark.createDataFrame([(old,), (new,), (other,)], "Id string")
    merged = spark.createDataFrame([(old, new)], "account_id string, survivor_id string")
    lists = [f"{old}; {other}", f"[{old[:15]}]", f"{old}{other}", f"{other},{old},{old}", "", None]
    calls = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(lists)], "Id string, ParentObjectId string, RelatedObjectIds string")
    copy = merge.merged_copy("call_logs", calls, merged, merge.listed_ids(accounts, merged)).orderBy("Id")
    assert [r[2] for r in copy.collect()] == [f"{new}; {other}", f"[{new[:15]}]", lists[2], f"{other},{new},{new}", "", None]
