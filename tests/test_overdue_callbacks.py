"""The callback watch: same result as a plain query, every case once across stops, late cases and a moving clock."""

from __future__ import annotations

import os
import tempfile
import datetime as dt

import pytest

from crmscope.sources.snapshot import SCHEMAS
from crmscope.streaming.overdue import OVERDUE_CALLBACKS_STREAM_SQL, overdue_callbacks_stream
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_matches_a_plain_query(spark, request, snapshot):
    base = request.getfixturevalue(snapshot)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):  # the second call finds nothing new
        found = overdue_callbacks_stream(spark, os.path.join(base, "cases.parquet"), checkpoint=state)
        assert_same_rows(spark_rows(found), duck_rows(duck_for(base), OVERDUE_CALLBACKS_STREAM_SQL))


def test_cases_wait_for_their_time(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(scratch, "cases")

    def arrive(*rows):
        cases = [{"Id": i, "CreatedDate": created, "X1st_Callback_Time": called} for i, created, called in rows]
        full = [tuple(case.get(f) for f in SCHEMAS["cases"].fieldNames()) for case in cases]
        spark.createDataFrame(full, SCHEMAS["cases"]).coalesce(1).write.mode("append").parquet(source)

    def reported(as_of):
        rows = overdue_callbacks_stream(spark, source, as_of=as_of, checkpoint=os.path.join(scratch, "state")).collect()
        return sorted(r["case_id"] for r in rows)

    def at(day, hour, minute=0):
        return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)

    arrive(("a", at(1, 8), None), ("in time", at(1, 8), at(1, 12)), ("b", at(1, 8), at(1, 12, 1)), ("night", at(1, 20), None))
    assert reported("2025-03-01") == ["a", "b"]
    assert reported("2025-03-02") == ["a", "b", "night"]
    arrive(("very late", at(1, 1), None), ("tomorrow", at(3, 1), None))
    assert reported("2025-03-02") == ["a", "b", "night", "very late"]
    assert reported("2025-03-03") == ["a", "b", "night", "tomorrow", "very late"]
    logged = spark.read.parquet(*[os.path.join(scratch, "state", run, "result") for run in os.listdir(os.path.join(scratch, "state"))
                                  if run.startswith("run=")])
    assert logged.count() == 5
