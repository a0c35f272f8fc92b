"""Field-change history of accounts and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.operators.reach import parent_links


def field_history_matches(
    accounts: DataFrame, opportunities: DataFrame, contacts: DataFrame, cases: DataFrame, field_history: DataFrame
) -> DataFrame:
    """History rows on an account, its opportunities, live contacts or cases; one row per (account, history Id).

    ParentId is looked up in the link table by plain equality (ids of
    different objects never coincide), then copies collapse in one distinct.
    """
    links = parent_links(accounts, contacts, opportunities, cases).select(
        "account_id", F.col("record_id").alias("ParentId")
    )
    hits = field_history.where(F.col("ParentId").isNotNull()).join(links, "ParentId", "inner")
    return hits.select(
        "account_id",
        F.col("Id").alias("history_id"),
        F.col("CreatedDate").alias("created"),
        F.col("ParentSobjectType").alias("object_type"),
        F.col("Field").alias("field"),
        F.col("OldValue").alias("old_value"),
        F.col("NewValue").alias("new_value"),
        F.col("CreatedById").alias("actor_id"),
    ).distinct()


def field_history_log(
    accounts: DataFrame,
    opportunities: DataFrame,
    contacts: DataFrame,
    cases: DataFrame,
    field_history: DataFrame,
    users: DataFrame,
    cap: int = 500,
) -> DataFrame:
    """Latest ``cap`` field changes per account (newest first, ties by history Id) with the acting user."""
    rows = field_history_matches(accounts, opportunities, contacts, cases, field_history)
    w = Window.partitionBy("account_id").orderBy(F.col("created").desc_nulls_last(), F.col("history_id").asc())
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
    actors = users.select(F.col("Id").alias("actor_id"), F.col("Name").alias("actor"))
    return top.join(actors, "actor_id", "left").select(
        "account_id", "history_id", "rank", "created", "object_type", "field", "old_value", "new_value", "actor"
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

FIELD_HISTORY_CTE = """acc AS (SELECT DISTINCT Id FROM accounts WHERE Id IS NOT NULL),
links AS (
  SELECT Id AS account_id, Id AS ref_id FROM acc
  UNION ALL SELECT c.AccountId, c.Id FROM contacts c JOIN acc ON c.AccountId = acc.Id WHERE c.IsDeleted = 0
  UNION ALL SELECT o.AccountId, o.Id FROM opportunities o JOIN acc ON o.AccountId = acc.Id
  UNION ALL SELECT x.AccountId, x.Id FROM cases x JOIN acc ON x.AccountId = acc.Id
),
hist AS (
  SELECT DISTINCT l.account_id, h.Id AS history_id, timezone('UTC', h.CreatedDate) AS created,
    h.ParentSobjectType AS object_type, h.Field AS field, h.OldValue AS old_value, h.NewValue AS new_value,
    h.CreatedById
  FROM field_history h JOIN links l ON h.ParentId = l.ref_id
)"""

FIELD_HISTORY_LOG_SQL = f"""WITH {FIELD_HISTORY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created DESC NULLS LAST, history_id) AS rnk
      FROM hist)
SELECT r.account_id, r.history_id, CAST(r.rnk AS INTEGER) AS rank, r.created, r.object_type, r.field, r.old_value,
  r.new_value, u.Name AS actor
FROM r LEFT JOIN users u ON u.Id = r.CreatedById WHERE r.rnk <= 500"""
