"""Deals over time: how long they stay in each stage, and how they stood on an earlier day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import utc_day_end


def stage_durations(opportunities: DataFrame, field_history: DataFrame, as_of: str = "2026-03-25") -> DataFrame:
    """Days and entries of every deal in every stage until the end of ``as_of`` (UTC).

    Each recorded change of StageName ends one stay and starts the next. The last stay of an open
    deal lasts until ``as_of``, that of a closed deal has no length.
    """
    end = utc_day_end(as_of)
    deals = opportunities.where(F.col("CreatedDate") < end).select(
        F.col("Id").alias("opportunity_id"), "StageName", F.col("CreatedDate").alias("created"),
        F.when(F.col("IsClosed") == 0, end).alias("open_until"))
    order = Window.partitionBy("opportunity_id").orderBy("CreatedDate", "Id")
    changes = (
        field_history.where((F.col("Field") == "StageName") & (F.col("CreatedDate") < end))
        .select(F.col("ParentId").alias("opportunity_id"), "Id", "CreatedDate", "OldValue", "NewValue")
        .dropDuplicates(["opportunity_id", "Id"])
        .withColumn("nth", F.row_number().over(order))
        .withColumn("next", F.lead("CreatedDate").over(order))
        .withColumn("previous", F.when(F.col("nth") == 1, F.col("OldValue")).otherwise(F.lag("NewValue").over(order)))
    )
    later = changes.join(deals, "opportunity_id").select(
        "opportunity_id", F.col("NewValue").alias("stage"), F.col("CreatedDate").alias("start"),
        F.coalesce("next", "open_until", "CreatedDate").alias("stop"), F.col("next").isNull().alias("last"),
        (~F.col("NewValue").eqNullSafe(F.col("previous"))).alias("entered"))
    start = changes.where("nth = 1").select("opportunity_id", "OldValue", F.col("CreatedDate").alias("changed"))
    first = deals.join(start, "opportunity_id", "left").select(
        "opportunity_id", F.when(F.col("changed").isNull(), F.col("StageName")).otherwise(F.col("OldValue")).alias("stage"),
        F.col("created").alias("start"), F.coalesce("changed", "open_until", "created").alias("stop"),
        F.col("changed").isNull().alias("last"), F.lit(True).alias("entered"))
    length = F.greatest(F.unix_micros("stop") - F.unix_micros("start"), F.lit(0))
    return first.unionByName(later).groupBy("opportunity_id", "stage").agg(
        (F.sum(length) / 86_400e6).alias("days"), F.count_if("entered").alias("entries"),
        F.bool_or("last").alias("is_current"))


TRACKED = {"stage": "StageName", "amount": "Amount", "close_date": "CloseDate", "owner": "OwnerId", "next_step": "NextStep"}
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def deals_as_of(opportunities: DataFrame, field_history: DataFrame, as_of: str = "2025-03-25") -> DataFrame:
    """Every deal that existed at the end of ``as_of`` (UTC), with its fields as they were then.

    A field's first change after that moment says what it held until then; without one it is as today. Only
    that one change of each field travels, however often a deal was edited.
    """
    end = utc_day_end(as_of)
    change = F.struct("CreatedDate", "Id", "OldValue")
    later = field_history.where((F.col("CreatedDate") >= end) & F.col("Field").isin(*TRACKED.values())).groupBy(
        F.col("ParentId").alias("Id")).agg(*(F.min(F.when(F.col("Field") == f, change)).alias(f"next_{name}")
                                             for name, f in TRACKED.items()))
    now = opportunities.where(F.col("CreatedDate") < end).select("Id", "AccountId", *TRACKED.values())

    def then(name: str) -> Column:
        old, known = F.col(f"next_{name}.OldValue"), F.col(f"next_{name}").isNotNull()
        if name == "amount":
            old = F.when(F.trim(old).rlike(_NUMBER), F.trim(old).cast("double"))
        return F.when(known, old).otherwise(F.col(TRACKED[name])).alias(name)

    return now.join(later, "Id", "left").select(F.col("Id").alias("opportunity_id"), F.col("AccountId").alias("account_id"),
                                                *map(then, TRACKED))


DEALS_AS_OF_SQL = """WITH c AS (
  SELECT ParentId, Field, OldValue FROM (SELECT DISTINCT * FROM field_history) WHERE CreatedDate >= TIMESTAMPTZ '2025-03-26 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ParentId, Field ORDER BY CreatedDate, Id) = 1
)
SELECT o.Id AS opportunity_id, o.AccountId AS account_id,
  CASE WHEN s.Field IS NULL THEN o.StageName ELSE s.OldValue END AS stage,
  CASE WHEN a.Field IS NULL THEN o.Amount WHEN regexp_matches(trim(a.OldValue), '^-?[0-9]+([.][0-9]+)?$')
    THEN CAST(trim(a.OldValue) AS DOUBLE) END AS amount,
  CASE WHEN d.Field IS NULL THEN o.CloseDate ELSE d.OldValue END AS close_date,
  CASE WHEN w.Field IS NULL THEN o.OwnerId ELSE w.OldValue END AS owner,
  CASE WHEN n.Field IS NULL THEN o.NextStep ELSE n.OldValue END AS next_step
FROM opportunities o
LEFT JOIN c s ON s.ParentId = o.Id AND s.Field = 'StageName' LEFT JOIN c a ON a.ParentId = o.Id AND a.Field = 'Amount'
LEFT JOIN c d ON d.ParentId = o.Id AND d.Field = 'CloseDate' LEFT JOIN c w ON w.ParentId = o.Id AND w.Field = 'OwnerId'
LEFT JOIN c n ON n.ParentId = o.Id AND n.Field = 'NextStep'
WHERE o.CreatedDate < TIMESTAMPTZ '2025-03-26 00:00:00+00'"""

STAGE_DURATIONS_SQL = """WITH deals AS (
  SELECT Id, StageName, IsClosed, CreatedDate AS created FROM opportunities
  WHERE CreatedDate < TIMESTAMPTZ '2026-03-26 00:00:00+00'
),
changes AS (
  SELECT DISTINCT h.Id, h.ParentId, h.CreatedDate AS changed, h.OldValue, h.NewValue
  FROM field_history h JOIN deals d ON h.ParentId = d.Id
  WHERE h.Field = 'StageName' AND h.CreatedDate < TIMESTAMPTZ '2026-03-26 00:00:00+00'
),
stays AS (
  SELECT d.Id AS deal, CASE WHEN f.Id IS NULL THEN d.StageName ELSE f.OldValue END AS stage, d.created AS start,
    0 AS nth, '' AS id
  FROM deals d LEFT JOIN (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY ParentId ORDER BY changed, Id) = 1) f ON f.ParentId = d.Id
  UNION ALL SELECT ParentId, NewValue, changed, 1, Id FROM changes
),
ordered AS (
  SELECT s.*, lead(start) OVER w AS stop, lead(nth) OVER w IS NULL AS last, lag(stage) OVER w AS before
  FROM stays s WINDOW w AS (PARTITION BY deal ORDER BY nth, start, id)
)
SELECT o.deal AS opportunity_id, o.stage,
  sum(greatest(epoch_us(CASE WHEN NOT o.last THEN o.stop WHEN d.IsClosed = 0 THEN TIMESTAMPTZ '2026-03-26 00:00:00+00'
    ELSE o.start END) - epoch_us(o.start), 0)) / 86400e6 AS days,
  count(*) FILTER (o.nth = 0 OR o.stage IS DISTINCT FROM o.before) AS entries, bool_or(o.last) AS is_current
FROM ordered o JOIN deals d ON d.Id = o.deal GROUP BY o.deal, o.stage"""
