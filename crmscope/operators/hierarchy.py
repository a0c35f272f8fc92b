"""Account hierarchy: resolve parent chains to their top-level account.

Parent chains are resolved by pointer jumping: every round, each unresolved
account jumps to its current target's target, so a chain of depth d needs
about log2(d) rounds of one self-join each, for all accounts at once. Round r
resolves every account of depth 2^(r-1) to 2^r - 1. An account has an ancestor
of each smaller depth, so once a round resolves nobody, all that remain run
into a cycle; no path ever grows past twice the deepest real one. Each round's
state is checkpointed to the shared checkpoint folder, which cuts the lineage
and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import count_true, equals_one
from crmscope.plans.storage import shared_root

SEP = ">"


def _initial_state(accounts: DataFrame) -> DataFrame:
    """Per account: the next account to look at (NULL once resolved), its distance, and the ids before it."""
    nodes = accounts.where(F.col("Id").isNotNull()).select(
        F.col("Id").alias("account_id"), F.when(F.col("ParentId") != "", F.col("ParentId")).alias("_parent")
    )
    ids = nodes.select(F.col("account_id").alias("nxt"))
    return nodes.join(ids, nodes["_parent"] == ids["nxt"], "left").select(
        "account_id", "nxt",
        F.when(F.col("nxt").isNull(), F.col("account_id")).alias("top_id"),
        F.when(F.col("nxt").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("account_id").alias("path"),
    )


def _jump(state: DataFrame) -> DataFrame:
    """One round: unresolved accounts take over their target's way; resolved ones stay out of the join."""
    target = state.select(
        F.col("account_id").alias("_at"), F.col("nxt").alias("_nxt"), F.col("top_id").alias("_top"),
        F.col("depth").alias("_depth"), F.col("path").alias("_path"),
    )
    moved = state.where(F.col("nxt").isNotNull()).join(target, F.col("nxt") == F.col("_at")).select(
        "account_id", F.col("_nxt").alias("nxt"), F.col("_top").alias("top_id"),
        (F.col("depth") + F.col("_depth")).alias("depth"), F.concat_ws(SEP, "path", "_path").alias("path"),
    )
    return state.where(F.col("nxt").isNull()).unionByName(moved)


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Top-level account, depth and id path of every account; NULL for chains that run into a cycle."""
    shared_root(accounts.sparkSession)
    state = _initial_state(accounts).checkpoint()
    pending, before = state.where(F.col("nxt").isNotNull()).count(), None
    while pending and pending != before:
        state = _jump(state).checkpoint()
        pending, before = state.where(F.col("nxt").isNotNull()).count(), pending
    resolved = F.col("nxt").isNull()
    return state.select("account_id", "top_id", F.when(resolved, F.col("depth")).cast("int").alias("depth"),
                        F.when(resolved, F.col("path")).alias("path"))


def group_rollup(
    hierarchy: DataFrame, accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Won amount, live contacts, member accounts and distinct tasks rolled up to each top-level account."""
    members = hierarchy.where(F.col("top_id").isNotNull()).select("account_id", "top_id")
    live = accounts.select(F.col("Id").alias("account_id"), (F.col("IsDeleted") == 0).alias("_live"))
    sizes = members.join(live, "account_id", "left").groupBy("top_id").agg(
        F.count(F.lit(1)).alias("members"), count_true(F.coalesce(F.col("_live"), F.lit(False))).alias("live_members")
    )
    # Pre-aggregate children per account, then roll the small per-account rows up the hierarchy.
    won = (
        opportunities.where(equals_one("IsWon") & F.col("AccountId").isNotNull())
        .groupBy(F.col("AccountId").alias("account_id"))
        .agg(F.sum("Amount").alias("_won"))
    )
    con = (
        contacts.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull())
        .groupBy(F.col("AccountId").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("_contacts"))
    )
    per_account = members.join(won, "account_id", "left").join(con, "account_id", "left").groupBy("top_id").agg(
        F.coalesce(F.sum("_won"), F.lit(0.0)).cast("double").alias("won_total"),
        F.coalesce(F.sum("_contacts"), F.lit(0)).cast("bigint").alias("live_contacts"),
    )
    task_ids = tasks.where(F.col("AccountId").isNotNull()).select(F.col("AccountId").alias("account_id"), "Id")
    task_counts = task_ids.join(members, "account_id", "inner").groupBy("top_id").agg(
        F.countDistinct("Id").alias("tasks")
    )
    return (
        sizes.join(per_account, "top_id", "left")
        .join(task_counts, "top_id", "left")
        .select(
            "top_id", "members", "live_members",
            F.coalesce(F.col("won_total"), F.lit(0.0)).alias("won_total"),
            F.coalesce(F.col("live_contacts"), F.lit(0)).cast("bigint").alias("live_contacts"),
            F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"),
        )
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

HIERARCHY_CTE = """acc AS (SELECT Id, ParentId FROM accounts WHERE Id IS NOT NULL),
valid AS (
  SELECT a.Id, CASE WHEN a.ParentId <> '' AND a.ParentId IN (SELECT Id FROM acc) THEN a.ParentId END AS pid FROM acc a
),
walk AS (
  WITH RECURSIVE w(start, cur, depth, path) AS (
    SELECT Id, Id, 0, Id FROM valid
    UNION ALL
    SELECT w.start, v.pid, w.depth + 1, w.path || '>' || v.pid
    FROM w JOIN valid v ON v.Id = w.cur
    WHERE v.pid IS NOT NULL AND w.depth <= (SELECT count(*) FROM acc)
  )
  SELECT * FROM w
),
ends AS (SELECT w.* FROM walk w JOIN valid v ON v.Id = w.cur WHERE v.pid IS NULL),
tree AS (
  SELECT v.Id AS account_id, e.cur AS top_id, CAST(e.depth AS INTEGER) AS depth, e.path
  FROM valid v LEFT JOIN ends e ON e.start = v.Id
)"""

ACCOUNT_HIERARCHY_SQL = f"""WITH {HIERARCHY_CTE}
SELECT account_id, top_id, depth, path FROM tree"""

GROUP_ROLLUP_SQL = f"""WITH {HIERARCHY_CTE},
m AS (SELECT t.account_id, t.top_id, a.IsDeleted FROM tree t JOIN accounts a ON a.Id = t.account_id
      WHERE t.top_id IS NOT NULL),
won AS (SELECT m.top_id, sum(o.Amount) AS w FROM opportunities o JOIN m ON m.account_id = o.AccountId
        WHERE o.IsWon = 1 GROUP BY 1),
lc AS (SELECT m.top_id, count(*) AS n FROM contacts c JOIN m ON m.account_id = c.AccountId
       WHERE c.IsDeleted = 0 GROUP BY 1),
tk AS (SELECT m.top_id, count(DISTINCT t.Id) AS n FROM tasks t JOIN m ON m.account_id = t.AccountId GROUP BY 1)
SELECT g.top_id, g.members, g.live_members, CAST(coalesce(won.w, 0) AS DOUBLE) AS won_total,
  coalesce(lc.n, 0) AS live_contacts, coalesce(tk.n, 0) AS tasks
FROM (SELECT top_id, count(*) AS members, count(*) FILTER (WHERE IsDeleted = 0) AS live_members FROM m GROUP BY 1) g
LEFT JOIN won USING (top_id) LEFT JOIN lc USING (top_id) LEFT JOIN tk USING (top_id)"""
