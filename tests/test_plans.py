"""Physical plans: reach rules stay hash joins, per-account caps are limited before the shuffle,
filters and column pruning reach the parquet scan."""

from __future__ import annotations

import pytest

from crmscope.operators import history, touches
from crmscope.plans import jobs
from crmscope.sources.snapshot import Snapshot


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["touch_tasks", "touch_calls", "touch_emails", "touch_cases", "field_history_log",
                                  "account_edges", "upgrade_radar", "account_profile", "contact_engagement",
                                  "id_reference_check", "account_search", "snapshot_kpis"])
def test_no_nested_loop_or_cartesian_join(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_timeline_limits_each_account_before_the_shuffle(spark, sf001):
    s = Snapshot(spark, sf001)
    timeline = touches.touch_timeline(touches.touch_candidates(
        s.accounts, s.contacts, s.opportunities, s.tasks, s.call_logs, s.email_sends, s.cases))
    text = plan_text(timeline)
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastNestedLoopJoin" not in text


def test_history_log_limits_each_account(spark, sf001):
    s = Snapshot(spark, sf001)
    log = history.field_history_log(s.accounts, s.opportunities, s.contacts, s.cases, s.field_history, s.users)
    assert "WindowGroupLimit" in plan_text(log)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.account_contacts(spark, sf001)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(IsDeleted), EqualTo(IsDeleted,0)" in scan
    assert "MobilePhone" not in scan


def test_stored_reach_map_needs_no_shuffle_by_record(spark, sf001):
    edges = jobs.account_edges(spark, sf001)
    per_record = edges.groupBy("record_id").count()
    executed = per_record._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in executed
    assert per_record.count() == edges.select("record_id").distinct().count()


def test_stored_timeline_needs_no_shuffle_by_account(spark, sf001):
    timeline = jobs.touch_timeline(spark, sf001)
    per_account = timeline.groupBy("account_id").count()
    assert "Exchange hashpartitioning" not in per_account._jdf.queryExecution().executedPlan().toString()
