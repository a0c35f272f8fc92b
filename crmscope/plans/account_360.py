"""The account detail page for all accounts at once: one wide row per account.

Every tab's count is first reduced to one row per account (partial
aggregation on the map side), then the narrow per-account tables are joined
to the account rows by ``account_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.operators import accounts as acc_ops
from crmscope.operators import history, touches
from crmscope.operators.pipeline import won_totals_by_account
from crmscope.plans.candidates import snapshot_totals
from crmscope.sources.snapshot import Snapshot

COUNT_COLUMNS = ("opportunities", "live_contacts", "live_assets", "cases", "touches", "history_changes")


def account_360(s: Snapshot) -> DataFrame:
    acc = s.accounts.select(
        F.col("Id").alias("account_id"), F.col("Name").alias("name"), "ParentId", "OwnerId"
    )
    parents = s.accounts.select(F.col("Id").alias("ParentId"), F.col("Name").alias("parent_name"))
    owners = s.users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("owner_name"))
    touch_stats = snapshot_totals(s).groupBy("account_id").agg(
        F.sum("n").alias("touches"), F.max("last_touch").alias("last_touch")
    )
    changes = history.field_history_matches(
        s.accounts, s.opportunities, s.contacts, s.cases, s.field_history
    ).groupBy("account_id").agg(F.count(F.lit(1)).alias("history_changes"))
    per_account = [
        won_totals_by_account(s.opportunities),
        acc_ops.opportunity_counts(s.opportunities),
        acc_ops.live_contact_counts(s.contacts),
        acc_ops.live_asset_counts(s.assets),
        acc_ops.case_counts(s.cases),
        touch_stats,
        changes,
    ]
    wide = reduce(lambda left, right: left.join(right, "account_id", "left"), per_account,
                  acc.join(parents, "ParentId", "left").join(owners, "OwnerId", "left"))
    return wide.select(
        "account_id", "name", "parent_name", "owner_name",
        F.coalesce(F.col("won_total"), F.lit(0.0)).cast("double").alias("won_total"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS[:5]],
        "last_touch",
        F.coalesce(F.col("history_changes"), F.lit(0)).cast("bigint").alias("history_changes"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

ACCOUNT_360_SQL = f"""WITH {touches.TOUCH_CANDIDATES_CTE},
hlinks AS (
  SELECT Id AS account_id, Id AS ref_id FROM acc
  UNION ALL SELECT c.AccountId, c.Id FROM contacts c JOIN acc ON c.AccountId = acc.Id WHERE c.IsDeleted = 0
  UNION ALL SELECT o.AccountId, o.Id FROM opportunities o JOIN acc ON o.AccountId = acc.Id
  UNION ALL SELECT x.AccountId, x.Id FROM cases x JOIN acc ON x.AccountId = acc.Id
),
hist AS (
  SELECT account_id, count(*) AS n FROM (
    SELECT DISTINCT l.account_id, h.Id FROM field_history h JOIN hlinks l ON h.ParentId = l.ref_id)
  GROUP BY 1
),
tstats AS (SELECT account_id, count(*) AS n, max(touch_ts) AS last_touch FROM candidates GROUP BY 1),
won AS (SELECT AccountId, sum(Amount) AS w FROM opportunities WHERE IsWon = 1 GROUP BY 1),
oc AS (SELECT AccountId, count(*) AS n FROM opportunities GROUP BY 1),
lc AS (SELECT AccountId, count(*) AS n FROM contacts WHERE IsDeleted = 0 GROUP BY 1),
la AS (SELECT AccountId, count(*) AS n FROM assets WHERE IsDeleted = 0 GROUP BY 1),
cc AS (SELECT AccountId, count(*) AS n FROM cases GROUP BY 1)
SELECT a.Id AS account_id, a.Name AS name, p.Name AS parent_name, u.Name AS owner_name,
  CAST(coalesce(won.w, 0) AS DOUBLE) AS won_total, coalesce(oc.n, 0) AS opportunities,
  coalesce(lc.n, 0) AS live_contacts, coalesce(la.n, 0) AS live_assets, coalesce(cc.n, 0) AS cases,
  coalesce(tstats.n, 0) AS touches, tstats.last_touch, coalesce(hist.n, 0) AS history_changes
FROM accounts a LEFT JOIN accounts p ON p.Id = a.ParentId LEFT JOIN users u ON u.Id = a.OwnerId
LEFT JOIN won ON won.AccountId = a.Id LEFT JOIN oc ON oc.AccountId = a.Id LEFT JOIN lc ON lc.AccountId = a.Id
LEFT JOIN la ON la.AccountId = a.Id LEFT JOIN cc ON cc.AccountId = a.Id
LEFT JOIN tstats ON tstats.account_id = a.Id LEFT JOIN hist ON hist.account_id = a.Id"""
