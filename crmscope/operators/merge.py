"""Merge clinics that were entered twice: all that refers to a double entry refers to the one that stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.operators.accounts import normalized_key

#: The columns of each table that may name an account.
REFERENCES = {
    "accounts": ("ParentId",), "contacts": ("AccountId",), "opportunities": ("AccountId",), "assets": ("AccountId",),
    "tasks": ("AccountId", "WhatId"), "call_logs": ("ParentObjectId",), "cases": ("AccountId",),
    "field_history": ("ParentId",), "upgrade_deals": ("AccountId",), "sms_logs": ("ParentObjectId",),
    "calendar_events": ("AccountId", "WhatId"), "waypoints": ("AccountId",), "feed_posts": ("ParentId",),
}
LISTED = "RelatedObjectIds"  # a text of ids of 15 or 18 characters, in some tables
TOKEN = "[A-Za-z0-9]+"


def double_entries(accounts: DataFrame) -> DataFrame:
    """Live accounts to merge, each with the one that stays: (account_id, survivor_id).

    Accounts with equal name and city, case and blanks aside, are one clinic; the oldest stays, of
    equally old ones that with the least id. Accounts without a name or city are left alone.
    """
    live = accounts.where(F.col("IsDeleted") == 0).select(
        "Id", "CreatedDate", normalized_key("Name").alias("name"), normalized_key("BillingCity").alias("city")).where(
        "name <> '' and city <> ''")
    oldest = live.groupBy("name", "city").agg(F.min(F.struct("CreatedDate", "Id"))["Id"].alias("survivor_id"))
    return live.join(oldest, ["name", "city"]).where("Id <> survivor_id").select(F.col("Id").alias("account_id"), "survivor_id")


def listed_ids(accounts: DataFrame, merged: DataFrame) -> DataFrame:
    """How merged accounts are spelt in lists of ids: (token, account_id, new), in full or by 15 characters."""
    short = accounts.groupBy(F.substring("Id", 1, 15).alias("token")).agg(F.min("Id").alias("account_id"))
    return merged.select(F.col("account_id").alias("token"), "account_id", F.col("survivor_id").alias("new")).unionByName(
        short.join(merged, "account_id").select("token", "account_id", F.substring("survivor_id", 1, 15).alias("new"))
    ).where(F.length("token").isin(15, 18)).dropDuplicates(["token"])


def _named(rows: DataFrame, spelt: DataFrame) -> DataFrame:
    """The distinct lists of ids that name merged accounts: (RelatedObjectIds, token, account_id, new)."""
    lists = rows.select(LISTED).where(F.col(LISTED).isNotNull()).distinct()
    tokens = F.array_distinct(F.regexp_extract_all(LISTED, F.lit(TOKEN), F.lit(0)))
    return lists.select(LISTED, F.explode(tokens).alias("token")).join(spelt, "token")


def references(tables: dict[str, DataFrame], merged: DataFrame, spelt: DataFrame) -> DataFrame:
    """Records that refer to merged accounts, each pair once: (table, record, account_id)."""
    found = []
    for name, rows in tables.items():
        record = F.col(rows.columns[0]).cast("string").alias("record")
        found.append(rows.select(F.lit(name).alias("table"), record, F.explode(F.array(*REFERENCES[name])).alias("account_id"))
                     .join(merged.select("account_id"), "account_id").select("table", "record", "account_id"))
        if LISTED in rows.columns:
            found.append(rows.select(F.lit(name).alias("table"), record, LISTED).join(_named(rows, spelt), LISTED)
                         .select("table", "record", "account_id"))
    return reduce(DataFrame.unionByName, found).distinct()


def merged_copy(name: str, rows: DataFrame, merged: DataFrame, spelt: DataFrame) -> DataFrame:
    """``rows`` of a table with references to merged accounts moved to the survivors; all else as it was."""
    columns, copy = rows.columns, rows
    for c in REFERENCES[name]:
        moved = merged.select(F.col("account_id").alias(c), F.col("survivor_id").alias("survivor_"))
        copy = copy.join(moved, c, "left").withColumn(c, F.coalesce("survivor_", c)).drop("survivor_")
    if LISTED in columns:
        swaps = _named(rows, spelt).groupBy(LISTED).agg(F.collect_list(F.struct("token", "new")).alias("swaps_"))
        whole = lambda token: F.concat(F.lit("(?<![A-Za-z0-9])"), token, F.lit("(?![A-Za-z0-9])"))
        copy = copy.join(swaps, LISTED, "left").withColumn(LISTED, F.when(F.col("swaps_").isNull(), F.col(LISTED)).otherwise(
            F.aggregate("swaps_", F.col(LISTED), lambda text, swap: F.regexp_replace(text, whole(swap["token"]), swap["new"]))))
    if name == "accounts":
        copy = copy.join(merged.select(F.col("account_id").alias("Id")), "Id", "left_anti").withColumn(
            "ParentId", F.when(F.col("ParentId") != F.col("Id"), F.col("ParentId")))
    return copy.select(*columns)


def clinic_merge(merged: DataFrame, found: DataFrame) -> DataFrame:
    """Each merged account with its survivor and the number of records moved."""
    return merged.join(found.groupBy("account_id").agg(F.count("*").alias("records")), "account_id", "left").select(
        "account_id", "survivor_id", F.coalesce("records", F.lit(0)).alias("records"))


# ---------------------------------------------------------------- the same result in DuckDB SQL, for the tests

_KEY = r"trim(regexp_replace(lower({}), '\s+', ' ', 'g'))"
_FIRST = {"upgrade_deals": "hs_deal_id"}

CLINIC_MERGE_SQL = rf"""WITH k AS (
  SELECT Id, CreatedDate, {_KEY.format("Name")} AS name, {_KEY.format("BillingCity")} AS city FROM accounts WHERE IsDeleted = 0
),
m AS (
  SELECT Id AS account_id, first_value(Id) OVER (PARTITION BY name, city ORDER BY CreatedDate, Id) AS survivor_id
  FROM k WHERE name <> '' AND city <> ''
),
short AS (SELECT substr(Id, 1, 15) AS s, min(Id) AS acc FROM accounts GROUP BY 1),
tokens AS (
  SELECT 'call_logs' AS t, Id, unnest(regexp_extract_all(RelatedObjectIds, '{TOKEN}')) AS token FROM call_logs
  UNION SELECT 'sms_logs', Id, unnest(regexp_extract_all(RelatedObjectIds, '{TOKEN}')) FROM sms_logs
),
refs AS (
  {" UNION ".join(f"SELECT '{t}' AS t, CAST({_FIRST.get(t, 'Id')} AS VARCHAR) AS id, {c} AS account_id FROM {t}"
                  for t, columns in REFERENCES.items() for c in columns)}
  UNION SELECT t, Id, token FROM tokens WHERE length(token) = 18
  UNION SELECT t, Id, acc FROM tokens JOIN short ON token = s
)
SELECT m.account_id, m.survivor_id, count(DISTINCT (r.t, r.id)) FILTER (r.id IS NOT NULL) AS records
FROM m LEFT JOIN refs r ON r.account_id = m.account_id WHERE m.account_id <> m.survivor_id GROUP BY ALL"""
