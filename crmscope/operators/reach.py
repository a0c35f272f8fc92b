"""Reach map: which records belong to which account.

The account detail views answer "everything about this account", where a
record may hang off the account directly or off one of its contacts,
opportunities or cases. Instead of one point query per account, these builders
produce set-based link tables keyed by ``account_id`` so that every view is a
plain equi-join for all accounts at once; a single account is a filter on top
that Catalyst pushes down to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import is_one


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids present in the accounts table, deleted ones included (Id is unique there)."""
    return accounts.select(F.col("Id").alias("account_id")).where(F.col("account_id").isNotNull())


def _owned(records: DataFrame, record_type: str, live_only: bool) -> DataFrame:
    rows = records
    if live_only:
        rows = rows.where(F.col("IsDeleted") == 0)
    return rows.select(
        F.col("AccountId").alias("account_id"), F.lit(record_type).alias("record_type"), F.col("Id").alias("record_id")
    ).where(F.col("account_id").isNotNull() & F.col("record_id").isNotNull())


def parent_links(
    accounts: DataFrame,
    contacts: DataFrame,
    opportunities: DataFrame,
    cases: DataFrame | None = None,
    live_contacts_only: bool = True,
) -> DataFrame:
    """(account_id, record_type, record_id) for the account itself, its contacts, opportunities and cases.

    These are the records other objects point at (WhatId, WhoId, ParentId...).
    Contacts are live ones only; opportunities and cases in any state. Rows
    naming an account that is not in the accounts table are dropped by one
    join of the union with the account ids (unique, so the join neither adds
    nor repeats rows). A semi-join would be pushed below the union and read
    the accounts once per part.
    """
    ids = known_accounts(accounts)
    parts = [
        ids.select("account_id", F.lit("account").alias("record_type"), F.col("account_id").alias("record_id")),
        _owned(contacts, "contact", live_contacts_only),
        _owned(opportunities, "opportunity", False),
    ]
    if cases is not None:
        parts.append(_owned(cases, "case", False))
    return keep_known(reduce(DataFrame.unionByName, parts), ids)


def keep_known(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose account_id is a known account, as one equi-join on the unique account ids."""
    return rows.join(ids, "account_id", "inner").select(*rows.columns)


def account_edges(
    accounts: DataFrame,
    contacts: DataFrame,
    opportunities: DataFrame,
    cases: DataFrame,
    tasks: DataFrame,
    assets: DataFrame,
) -> DataFrame:
    """The reach map: every record tied to every account it belongs to, each pair once.

    Paths: the account itself; its live contacts; its opportunities; its cases;
    tasks whose AccountId or WhatId is the account; its live assets. A
    reference to an account that is not in the accounts table gives no row.
    A task of two accounts gives one row per account.
    """
    ids = known_accounts(accounts)
    task_refs = tasks.select(
        F.col("Id").alias("record_id"),
        F.explode(F.array_distinct(F.array(F.col("AccountId"), F.col("WhatId")))).alias("account_id"),
    ).where(F.col("account_id").isNotNull() & F.col("record_id").isNotNull())
    parts = [
        parent_links(accounts, contacts, opportunities, cases),
        keep_known(
            task_refs.select("account_id", F.lit("task").alias("record_type"), "record_id")
            .unionByName(_owned(assets, "asset", True)),
            ids,
        ),
    ]
    # Repeated input rows (copies of a task) and two paths to one record collapse here.
    return reduce(DataFrame.unionByName, parts).distinct()


def page_records(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, cases: DataFrame,
                 tasks: DataFrame, assets: DataFrame) -> DataFrame:
    """The records that each account's detail page finds by its own rule, worked out without the reach map."""
    live = F.col("IsDeleted") == 0
    sources = [
        ("account", accounts, ("Id",)), ("contact", contacts.where(live), ("AccountId",)),
        ("asset", assets.where(live), ("AccountId",)), ("opportunity", opportunities, ("AccountId",)),
        ("case", cases, ("AccountId",)), ("task", tasks, ("AccountId", "WhatId")),
    ]
    found = [rows.select(F.col(c).alias("account_id"), F.lit(t).alias("record_type"), F.col("Id").alias("record_id"))
             for t, rows, columns in sources for c in columns]
    return reduce(DataFrame.unionByName, found).join(known_accounts(accounts), "account_id", "left_semi")


def compared_records(edges: DataFrame, page: DataFrame) -> DataFrame:
    """Each record of either side once, with in_map and on_page; rows where these differ are faults of the map."""
    sides = edges.withColumn("in_map", F.lit(True)).withColumn("on_page", F.lit(False)).unionByName(
        page.withColumn("in_map", F.lit(False)).withColumn("on_page", F.lit(True)))
    return sides.groupBy("account_id", "record_type", "record_id").agg(
        F.bool_or("in_map").alias("in_map"), F.bool_or("on_page").alias("on_page"))


def reach_consistency(compared: DataFrame) -> DataFrame:
    """Records per account and type in the map, on the page, and on one side only."""
    return compared.groupBy("account_id", "record_type").agg(
        F.count_if("in_map").alias("in_map_"), F.count_if("on_page").alias("on_page_"),
        F.count_if(F.col("in_map") != F.col("on_page")).alias("differing"),
    ).withColumnsRenamed({"in_map_": "in_map", "on_page_": "on_page"})


def orphan_records(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opportunities whose account is missing (NULL) or names no account: amounts a leaderboard loses."""
    ids = known_accounts(accounts).withColumn("_known", F.lit(True))
    opps = opportunities.select(
        F.col("Id").alias("opportunity_id"),
        F.col("AccountId").alias("account_id"),
        F.col("Amount").alias("amount"),
        is_one("IsWon").alias("is_won"),
    )
    joined = opps.join(ids, "account_id", "left")
    return joined.where(F.col("_known").isNull()).select(
        "opportunity_id",
        "account_id",
        F.when(F.col("account_id").isNull(), F.lit("no_account")).otherwise(F.lit("unknown_account")).alias("reason"),
        "amount",
        "is_won",
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

ACCOUNT_EDGES_SQL = """WITH a AS (SELECT DISTINCT Id FROM accounts WHERE Id IS NOT NULL)
SELECT DISTINCT account_id, record_type, record_id FROM (
  SELECT Id AS account_id, 'account' AS record_type, Id AS record_id FROM a
  UNION ALL SELECT c.AccountId, 'contact', c.Id FROM contacts c JOIN a ON c.AccountId = a.Id WHERE c.IsDeleted = 0
  UNION ALL SELECT o.AccountId, 'opportunity', o.Id FROM opportunities o JOIN a ON o.AccountId = a.Id
  UNION ALL SELECT x.AccountId, 'case', x.Id FROM cases x JOIN a ON x.AccountId = a.Id
  UNION ALL SELECT a.Id, 'task', t.Id FROM tasks t JOIN a ON t.AccountId = a.Id
  UNION ALL SELECT a.Id, 'task', t.Id FROM tasks t JOIN a ON t.WhatId = a.Id
  UNION ALL SELECT s.AccountId, 'asset', s.Id FROM assets s JOIN a ON s.AccountId = a.Id WHERE s.IsDeleted = 0
) WHERE record_id IS NOT NULL"""

ORPHAN_RECORDS_SQL = """SELECT o.Id AS opportunity_id, o.AccountId AS account_id,
  CASE WHEN o.AccountId IS NULL THEN 'no_account' ELSE 'unknown_account' END AS reason,
  o.Amount AS amount, coalesce(o.IsWon = 1, false) AS is_won
FROM opportunities o
WHERE o.AccountId IS NULL OR o.AccountId NOT IN (SELECT Id FROM accounts WHERE Id IS NOT NULL)"""


REACH_CONSISTENCY_SQL = f"""SELECT account_id, record_type, count(*) AS in_map, count(*) AS on_page, 0 AS differing
FROM ({ACCOUNT_EDGES_SQL}) GROUP BY ALL"""
