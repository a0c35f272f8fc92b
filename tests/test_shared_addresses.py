"""Marketing e-mails to addresses that several accounts share. All people, addresses and sends are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crmscope.operators import touches
from crmscope.plans import jobs
from crmscope.plans.storage import app_path
from crmscope.sources.snapshot import SCHEMAS, exists


def shared_mailboxes(spark):
    """Accounts with few addresses between them, and sends by address, by contact, by both, and repeated ones."""
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    accounts = [(f"a{i}",) for i in range(4)]
    people = [(f"c{i}", rng.choice(["a0", "a1", "a2", "a3", "gone", None]), rng.choice(["Desk@x", "desk@X", "b@x", "c@x", "", None]),
               int(i % 5 == 0)) for i in range(20)]
    sends = [(f"s{i:02}", rng.choice([f"c{rng.randrange(20)}", None]), rng.choice(["desk@x", "B@x", "c@x", "", " b@x", None]),
              start + dt.timedelta(days=rng.randrange(12)), "list", "Sent") for i in range(60)]
    return (spark.createDataFrame(accounts, "Id string"),
            spark.createDataFrame(people, "Id string, AccountId string, Email string, IsDeleted int"),
            spark.createDataFrame(sends + sends[::3], "Id string, RecipientId string, EmailAddress string, CreatedDate timestamp, "
                                                      "ListEmailId string, Result string"), people, sends)


@pytest.mark.parametrize("cap", [None, 3, 300])
def test_each_account_gets_the_latest_sends_of_its_addresses_and_contacts(spark, cap):
    accounts, contacts, email_sends, people, sends = shared_mailboxes(spark)
    expected = set()
    for account in ("a0", "a1", "a2", "a3"):
        mine = [p for p in people if p[1] == account and not p[3]]
        ids, addresses = {p[0] for p in mine}, {p[2].lower() for p in mine if p[2]}
        hits = [s for s in sends if s[1] in ids or (s[2] is not None and s[2].lower() in addresses)]
        expected |= {(account, s[0]) for s in sorted(hits, key=lambda s: (-s[3].timestamp(), s[0]))[:cap]}
    found = touches.touch_emails(accounts, contacts, email_sends, cap).select("account_id", "record_id").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def limits_addresses_first(df) -> bool:
    return "WindowGroupLimit [address" in df._jdf.queryExecution().optimizedPlan().toString()


def test_an_address_is_cut_to_its_latest_sends_before_it_meets_its_accounts(spark, sf001):
    assert limits_addresses_first(jobs.touch_emails(spark, sf001))


def test_recency_reads_no_more_sends_of_an_address_than_can_count(spark, sf001):
    assert limits_addresses_first(jobs.account_touch_recency(spark, sf001))


def test_counts_read_no_more_sends_of_an_address_than_can_count(spark, sf001):
    assert limits_addresses_first(jobs.touch_counts(spark, sf001))


def meets_accounts_one_by_one(df) -> bool:
    """Whether single sends are ranked for each account, which takes a row for each account that shares an address."""
    return "WindowGroupLimit [account_id" in df._jdf.queryExecution().optimizedPlan().toString()


def test_recency_sums_up_an_address_before_it_meets_its_accounts(spark, sf001):
    assert not meets_accounts_one_by_one(jobs.account_touch_recency(spark, sf001))


def test_counts_sum_up_an_address_before_it_meets_its_accounts(spark, sf001):
    assert not meets_accounts_one_by_one(jobs.touch_counts(spark, sf001))


@pytest.mark.parametrize("cap", [1, 3, 8, 300])
@pytest.mark.parametrize("until", [None, "2025-01-04", "2025-01-09"])
def test_totals_are_those_of_the_latest_sends_of_each_account(spark, cap, until):
    accounts, contacts, email_sends, *_ = shared_mailboxes(spark)
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("opportunities", "tasks", "call_logs", "cases")}
    single = touches.touch_emails(accounts, contacts, email_sends, cap)
    summed = touches.touch_totals(accounts, contacts, email_sends=email_sends, email_cap=cap, until=until, **none)
    expected = touches.totals(single, until).drop("later")
    assert sorted(summed.collect(), key=str) == sorted(expected.select(*summed.columns).collect(), key=str)


def rows_by_part(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_tasks_of_one_large_account_are_counted_once_in_many_parts(spark):
    accounts, contacts, *_ = shared_mailboxes(spark)
    # Made up: each task names the account twice and half of them are stored twice.
    tasks = spark.createDataFrame([{"Id": f"t{i}", "AccountId": "a0", "WhatId": "a0"} for i in [*range(400), *range(200)]], SCHEMAS["tasks"])
    parts = rows_by_part(touches.touch_tasks(accounts, contacts, spark.createDataFrame([], SCHEMAS["opportunities"]), tasks))
    assert sum(parts) == 400 and max(parts) < 100


def test_copies_of_sends_are_removed_in_many_parts(spark):
    accounts, contacts, email_sends, _, sends = shared_mailboxes(spark)
    parts = rows_by_part(touches.email_paths(accounts, contacts, email_sends)[0])
    assert sum(parts) == sum(s[2] is not None for s in sends) and max(parts) < 30


def sends_by_day(spark, values):
    """Sends of each account's days, one by one and as summed up before addresses meet their accounts."""
    accounts, contacts, email_sends, *_ = shared_mailboxes(spark)
    single = touches.touch_emails(accounts, contacts, email_sends, cap=None)
    summed = touches.touch_emails(accounts, contacts, email_sends, cap=None, daily=values)
    assert summed.count() < single.count()
    return touches.by_day(single, values), summed


def test_the_timeline_keeps_no_second_copy_of_its_texts(spark, sf001):
    assert jobs.touch_timeline_all_sources(spark, sf001).where("body <> ''").count() > 0
    assert not exists(spark, app_path(spark, "tables", "channel_texts"))
