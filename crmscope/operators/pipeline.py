"""Sales pipeline rollups: deal status, loss reasons, leaderboards and headline totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import count_true, is_missing, equals_one, is_one, sum0


def won_totals_by_account(opportunities: DataFrame) -> DataFrame:
    """(account_id, won_total) over won opportunities; partial aggregation keeps hot accounts cheap."""
    return (
        opportunities.where(equals_one("IsWon") & F.col("AccountId").isNotNull())
        .groupBy(F.col("AccountId").alias("account_id"))
        .agg(sum0("Amount").cast("double").alias("won_total"))
    )


def is_lost_stage(stage: str = "StageName"):
    return F.coalesce(F.lower(F.col(stage)).contains("lost"), F.lit(False))


def deal_status():
    """Won, Lost or Open; a NULL IsWon is not won."""
    return F.when(is_one("IsWon"), F.lit("Won")).when(is_lost_stage(), F.lit("Lost")).otherwise(F.lit("Open"))


def opportunity_status(opportunities: DataFrame) -> DataFrame:
    """Each account's opportunities labelled Won / Lost / Open with the account's won total beside them.

    A NULL IsWon is not won. The loss reason shows on lost-stage deals only.
    """
    opps = opportunities.where(F.col("AccountId").isNotNull())
    lost = is_lost_stage()
    rows = opps.select(
        F.col("Id").alias("opportunity_id"),
        F.col("AccountId").alias("account_id"),
        deal_status().alias("status"),
        F.col("StageName").alias("stage"),
        F.col("Amount").alias("amount"),
        F.col("CloseDate").alias("close_date"),
        F.when(lost & ~is_missing("Reason_Lost"), F.col("Reason_Lost")).otherwise(F.lit("")).alias("why_lost"),
    )
    totals = won_totals_by_account(opportunities)
    return rows.join(totals, "account_id", "left").select(
        "opportunity_id", "account_id", "status", "stage", "amount", "close_date", "why_lost",
        F.coalesce(F.col("won_total"), F.lit(0.0)).alias("account_won_total"),
    )


def lost_reason_mix(opportunities: DataFrame, n: int = 5) -> DataFrame:
    """Per account, the ``n`` most frequent non-blank loss reasons of its lost deals (ties by reason)."""
    lost = opportunities.where(
        F.col("AccountId").isNotNull() & is_lost_stage() & (F.trim(F.col("Reason_Lost")) != F.lit(""))
    )
    counts = lost.groupBy(F.col("AccountId").alias("account_id"), F.col("Reason_Lost").alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("account_id").orderBy(F.col("n").desc(), F.col("reason").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sales_kpis(opportunities: DataFrame) -> DataFrame:
    """One row: all opportunities, won ones and the won amount, orphans included."""
    won = is_one("IsWon")
    return opportunities.agg(
        F.count(F.lit(1)).alias("opportunities"),
        count_true(won).alias("won"),
        F.coalesce(F.sum(F.when(won, F.col("Amount"))), F.lit(0.0)).cast("double").alias("won_total"),
    )


def won_by_year(opportunities: DataFrame) -> DataFrame:
    """Won amount and count by the first four characters of the close date text (NULL dates left out)."""
    won = opportunities.where(equals_one("IsWon") & F.col("CloseDate").isNotNull())
    return won.groupBy(F.substring("CloseDate", 1, 4).alias("year")).agg(
        F.coalesce(F.sum("Amount"), F.lit(0.0)).cast("double").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def won_amount_cube(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals and amount by territory, owner and close year, with the totals of every combination of these.

    all_territories, all_owners and all_years tell a total from a value that is NULL in the data. Deals
    are summed up by all three first, so only these sums are repeated for the totals.
    """
    territories = accounts.select(F.col("Id").alias("AccountId"), F.col("Territory").alias("territory"))
    by = ["territory", "owner_id", "year"]
    cells = opportunities.where(equals_one("IsWon")).join(territories, "AccountId", "left").groupBy(
        "territory", F.col("OwnerId").alias("owner_id"), F.substring("CloseDate", 1, 4).alias("year")).agg(
        F.count("*").alias("won"), F.sum("Amount").alias("amount"))
    return cells.cube(*by).agg(
        *((F.grouping(c) == 1).alias(name) for c, name in zip(by, ("all_territories", "all_owners", "all_years"))),
        F.sum("won").alias("won_"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("won_total")).withColumnRenamed("won_", "won")


def won_by_account_group(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won amount per account group; deals without a known account form '(unknown clinic)' groups.

    Group key: AccountId ('' when NULL), the account's Name or '(unknown clinic)',
    its BillingState or '—'. Uncapped, so the amounts add up to the won total.
    """
    won = opportunities.where(equals_one("IsWon")).select("AccountId", "Amount")
    acc = accounts.select(F.col("Id").alias("AccountId"), F.col("Name").alias("_name"),
                          F.col("BillingState").alias("_state"), F.lit(True).alias("_hit"))
    joined = won.join(acc, "AccountId", "left")
    return joined.groupBy(
        F.coalesce(F.col("AccountId"), F.lit("")).alias("account_id"),
        F.when(F.col("_hit"), F.col("_name")).otherwise(F.lit("(unknown clinic)")).alias("clinic"),
        F.coalesce(F.when(F.col("_hit"), F.col("_state")), F.lit("—")).alias("state"),
    ).agg(F.coalesce(F.sum("Amount"), F.lit(0.0)).cast("double").alias("amount"))


def top_won_accounts(opportunities: DataFrame, accounts: DataFrame, n: int = 50) -> DataFrame:
    """Leaderboard of the ``n`` account groups with the largest won amount, ranked 1..n.

    The ranking is global, but the cap lets Spark keep only the top ``n`` of
    each partition before the single small merge (a group limit, not a sort
    of every account in one task).
    """
    groups = won_by_account_group(opportunities, accounts)
    w = Window.orderBy(F.col("amount").desc(), F.col("account_id").asc(), F.col("clinic").asc())
    return groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def open_deals_by_stage(opportunities: DataFrame) -> DataFrame:
    """Open (not closed) deals by stage: count, amount and how many carry an amount."""
    return (
        opportunities.where(F.col("IsClosed") == 0)
        .groupBy(F.col("StageName").alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.coalesce(F.sum("Amount"), F.lit(0.0)).cast("double").alias("amount"),
            F.count("Amount").alias("with_amount"),
        )
    )


def win_rate_by_source(opportunities: DataFrame) -> DataFrame:
    """Win rate and won amount of closed deals by lead source."""
    won = is_one("IsWon")
    return (
        opportunities.where((F.col("IsClosed") == 1) & F.col("IsWon").isNotNull())
        .groupBy(F.col("LeadSource").alias("lead_source"))
        .agg(
            F.count(F.lit(1)).alias("closed"),
            count_true(won).alias("won"),
            F.coalesce(F.sum(F.when(won, F.col("Amount"))), F.lit(0.0)).cast("double").alias("won_amount"),
        )
        .withColumn("win_rate", F.col("won") / F.col("closed"))
        .select("lead_source", "closed", "won", "win_rate", "won_amount")
    )


def owner_leaderboard(opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Won deals and won amount per owner, with the owner's name and active state."""
    per_owner = (
        opportunities.where(equals_one("IsWon"))
        .groupBy(F.col("OwnerId").alias("owner_id"))
        .agg(F.count(F.lit(1)).alias("won"), F.coalesce(F.sum("Amount"), F.lit(0.0)).cast("double").alias("won_total"))
    )
    u = users.select(F.col("Id").alias("owner_id"), F.col("Name").alias("owner_name"), F.col("IsActive"))
    return per_owner.join(u, "owner_id", "left").select(
        "owner_id",
        "owner_name",
        F.when(F.col("IsActive") == 1, F.lit(True)).when(F.col("IsActive").isNotNull(), F.lit(False)).alias("active"),
        "won",
        "won_total",
    )


def deal_amount_quantiles(opportunities: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of won amounts per deal type (bounded-memory sketch)."""
    won = opportunities.where(equals_one("IsWon") & F.col("Amount").isNotNull())
    return won.groupBy(F.col("Type").alias("deal_type")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("Amount", [0.5, 0.9], accuracy).alias("_q"),
    ).select("deal_type", "deals", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def snapshot_kpis(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row of snapshot totals, from a single aggregate over the four tables' contributions.

    Each table contributes narrow indicator rows; one global aggregate with
    partial sums per partition then yields the row without any join.
    """
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("double")

    def part(df, accounts=zero, partners=zero, contacts=zero, opps=zero, tasks=zero, won=none):
        return df.select(
            accounts.alias("a"), partners.alias("p"), contacts.alias("c"), opps.alias("o"),
            tasks.alias("t"), won.alias("w"),
        )

    one = F.lit(1).cast("bigint")
    live = F.col("IsDeleted") == 0
    rows = (
        part(accounts, accounts=F.when(live, one).otherwise(zero),
             partners=F.when(live & is_one("Partner"), one).otherwise(zero))
        .unionByName(part(contacts, contacts=F.when(live, one).otherwise(zero)))
        .unionByName(part(opportunities, opps=one, won=F.when(is_one("IsWon"), F.col("Amount"))))
        .unionByName(part(tasks, tasks=one))
    )
    return rows.agg(
        F.sum("a").alias("accounts"), F.sum("p").alias("partners"), F.sum("c").alias("contacts"),
        F.sum("o").alias("opportunities"), F.sum("t").alias("tasks"),
        F.coalesce(F.sum("w"), F.lit(0.0)).cast("double").alias("won_total"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("accounts", "partners", "contacts", "opportunities", "tasks")],
        "won_total",
    )


def stage_transitions(field_history: DataFrame) -> DataFrame:
    """Counts of recorded opportunity stage changes from old to new value."""
    changes = field_history.where(
        (F.col("ParentSobjectType") == "Opportunity") & (F.col("Field") == "StageName")
    ).select("Id", "ParentId", "OldValue", "NewValue").distinct()
    return changes.groupBy(F.col("OldValue").alias("old_stage"), F.col("NewValue").alias("new_stage")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("ParentId").alias("opportunities")
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

OPPORTUNITY_STATUS_SQL = """WITH won AS (
  SELECT AccountId, sum(Amount) AS w FROM opportunities WHERE IsWon = 1 AND AccountId IS NOT NULL GROUP BY 1
)
SELECT o.Id AS opportunity_id, o.AccountId AS account_id,
  CASE WHEN o.IsWon = 1 THEN 'Won' WHEN contains(lower(o.StageName), 'lost') THEN 'Lost' ELSE 'Open' END AS status,
  o.StageName AS stage, o.Amount AS amount, o.CloseDate AS close_date,
  CASE WHEN contains(lower(o.StageName), 'lost')
       AND NOT (o.Reason_Lost IS NULL OR lower(trim(o.Reason_Lost)) IN ('nan', 'nat', 'none', 'null'))
       THEN o.Reason_Lost ELSE '' END AS why_lost,
  CAST(coalesce(won.w, 0) AS DOUBLE) AS account_won_total
FROM opportunities o LEFT JOIN won ON won.AccountId = o.AccountId
WHERE o.AccountId IS NOT NULL"""

LOST_REASON_MIX_SQL = """WITH c AS (
  SELECT AccountId AS account_id, Reason_Lost AS reason, count(*) AS n FROM opportunities
  WHERE AccountId IS NOT NULL AND contains(lower(StageName), 'lost') AND trim(Reason_Lost) <> ''
  GROUP BY ALL
)
SELECT account_id, reason, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, reason) AS rnk FROM c
) WHERE rnk <= 5"""

SALES_KPIS_SQL = """SELECT count(*) AS opportunities, count(*) FILTER (WHERE IsWon = 1) AS won,
  CAST(coalesce(sum(Amount) FILTER (WHERE IsWon = 1), 0) AS DOUBLE) AS won_total
FROM opportunities"""

WON_BY_YEAR_SQL = """SELECT substr(CloseDate, 1, 4) AS year, CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total,
  count(*) AS n
FROM opportunities WHERE IsWon = 1 AND CloseDate IS NOT NULL GROUP BY 1"""

WON_AMOUNT_CUBE_SQL = """SELECT a.Territory AS territory, o.OwnerId AS owner_id, substr(o.CloseDate, 1, 4) AS year,
  grouping(territory) = 1 AS all_territories, grouping(owner_id) = 1 AS all_owners, grouping(year) = 1 AS all_years,
  count(*) AS won, CAST(coalesce(sum(o.Amount), 0) AS DOUBLE) AS won_total
FROM opportunities o LEFT JOIN accounts a ON a.Id = o.AccountId WHERE o.IsWon = 1
GROUP BY CUBE (territory, owner_id, year)"""

TOP_WON_ACCOUNTS_SQL = """WITH g AS (
  SELECT coalesce(o.AccountId, '') AS account_id,
    CASE WHEN a.Id IS NOT NULL THEN a.Name ELSE '(unknown clinic)' END AS clinic,
    coalesce(CASE WHEN a.Id IS NOT NULL THEN a.BillingState END, '—') AS state,
    CAST(coalesce(sum(o.Amount), 0) AS DOUBLE) AS amount
  FROM opportunities o LEFT JOIN accounts a ON a.Id = o.AccountId
  WHERE o.IsWon = 1 GROUP BY ALL
)
SELECT account_id, clinic, state, amount, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY amount DESC, account_id, clinic) AS rnk FROM g
) WHERE rnk <= 50"""

OPEN_DEALS_BY_STAGE_SQL = """SELECT StageName AS stage, count(*) AS deals,
  CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS amount, count(Amount) AS with_amount
FROM opportunities WHERE IsClosed = 0 GROUP BY 1"""

WIN_RATE_BY_SOURCE_SQL = """SELECT LeadSource AS lead_source, count(*) AS closed,
  count(*) FILTER (WHERE IsWon = 1) AS won, count(*) FILTER (WHERE IsWon = 1) / count(*) AS win_rate,
  CAST(coalesce(sum(Amount) FILTER (WHERE IsWon = 1), 0) AS DOUBLE) AS won_amount
FROM opportunities WHERE IsClosed = 1 AND IsWon IS NOT NULL GROUP BY 1"""

OWNER_LEADERBOARD_SQL = """WITH g AS (
  SELECT OwnerId, count(*) AS won, CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS won_total
  FROM opportunities WHERE IsWon = 1 GROUP BY 1
)
SELECT g.OwnerId AS owner_id, u.Name AS owner_name,
  CASE WHEN u.IsActive = 1 THEN true WHEN u.IsActive IS NOT NULL THEN false END AS active, g.won, g.won_total
FROM g LEFT JOIN users u ON u.Id = g.OwnerId"""

SNAPSHOT_KPIS_SQL = """SELECT
  (SELECT count(*) FROM accounts WHERE IsDeleted = 0) AS accounts,
  (SELECT count(*) FROM accounts WHERE IsDeleted = 0 AND Partner = 1) AS partners,
  (SELECT count(*) FROM contacts WHERE IsDeleted = 0) AS contacts,
  (SELECT count(*) FROM opportunities) AS opportunities,
  (SELECT count(*) FROM tasks) AS tasks,
  (SELECT CAST(coalesce(sum(Amount), 0) AS DOUBLE) FROM opportunities WHERE IsWon = 1) AS won_total"""

STAGE_TRANSITIONS_SQL = """WITH h AS (
  SELECT DISTINCT Id, ParentId, OldValue, NewValue FROM field_history
  WHERE ParentSobjectType = 'Opportunity' AND Field = 'StageName'
)
SELECT OldValue AS old_stage, NewValue AS new_stage, count(DISTINCT Id) AS changes,
  count(DISTINCT ParentId) AS opportunities
FROM h GROUP BY ALL"""
