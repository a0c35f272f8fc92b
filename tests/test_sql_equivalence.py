"""Every job with a stated result is compared with its DuckDB DuckDB SQL on the same tables.

Runs on the sf0.01 snapshot and on the small snapshot with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from crmscope.operators import accounts, contacts
from crmscope.operators import dossier, search
from crmscope.plans import account_360, jobs
from tests.conftest import duck_for
from tests.support import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_dossiers_hold_every_record(spark, request, snapshot):
    base = request.getfixturevalue(snapshot)
    pages = jobs.account_dossier(spark, base)
    lists = ("people", "deals", "equipment", "cases", "visits")
    counts = pages.selectExpr("account_id", "name", *(f"size({c}) as {c}" for c in lists))
    assert_same_rows(spark_rows(counts), duck_rows(duck_for(base), dossier.ACCOUNT_DOSSIER_COUNTS_SQL))
    assert pages.where("exists(deals, d -> d.status is null) or people <> array_sort(people)").isEmpty()


def test_deals_as_of_today_are_the_deals(spark, odd):
    found = jobs.deals_as_of(spark, odd, as_of="2027-01-01")
    now = duck_rows(duck_for(odd), """SELECT Id AS opportunity_id, AccountId AS account_id, StageName AS stage, Amount AS amount,
        CloseDate AS close_date, OwnerId AS owner, NextStep AS next_step FROM opportunities""")
    assert_same_rows(spark_rows(found), now)
