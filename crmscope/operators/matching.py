"""Pairs that belong together or exclude each other: visits at one time, and clinics with nearly one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import utc_timestamp_text
from crmscope.operators.accounts import normalized_key
from crmscope.operators.search import trigrams

_ISO_MOMENT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _moment(c: str) -> Column:
    head = F.substring(c, 1, 19)
    return F.when(head.rlike(_ISO_MOMENT), utc_timestamp_text(head))


def rep_visit_overlaps(waypoints: DataFrame) -> DataFrame:
    """Pairs of visits of one rep that overlap in time, with the time that they share.

    Visits meet only in the days they touch, and each pair is reported in the day in which the later
    one starts, so a rep's visits are never all compared. A visit with one known time lasts no time.
    Visits without a time, ending before they start, or without a rep are left out.
    """
    arrival, departure = _moment("ArrivalTime"), _moment("DepartureTime")
    visits = waypoints.select("Id", F.col("OwnerId").alias("owner_id"), F.coalesce(arrival, departure).alias("start"),
                              F.coalesce(departure, arrival).alias("end")).where(
        F.col("owner_id").isNotNull() & (F.col("start") <= F.col("end")))

    def day(moment: Column) -> Column:
        return F.floor(F.unix_seconds(moment) / 86400)

    daily = visits.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end")))))
    a, b = (daily.select("owner_id", "day", F.col("Id").alias(f"visit_{x}"), F.col("start").alias(f"start_{x}"),
                         F.col("end").alias(f"end_{x}")) for x in "ab")
    starts = F.greatest("start_a", "start_b")
    met = a.join(b, ["owner_id", "day"]).where(
        (F.col("visit_a") < F.col("visit_b")) & (F.col("start_a") < F.col("end_b")) & (F.col("start_b") < F.col("end_a"))
        & (F.col("day") == day(starts)))
    return met.select("visit_a", "visit_b", "owner_id", starts.alias("starts"), F.least("end_a", "end_b").alias("ends"))


def _similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs (city_key, name_a, name_b, similarity) of different names in one city.

    A name is listed under its rarest trigrams only, as many as it takes for two similar names to meet.
    Where they meet, sizes and positions already rule out most pairs; the rest are compared in full.
    """
    grams = names.withColumn("grams", trigrams(F.col("name_key"))).where(F.size("grams") > 0)
    each = grams.select("city_key", "name_key", F.explode("grams").alias("gram"))
    ordered = each.join(each.groupBy("gram").agg(F.count("*").alias("names")), "gram").groupBy("city_key", "name_key").agg(
        F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("ordered"))
    size = F.size("ordered")
    listed = ordered.select(
        "city_key", "name_key", size.alias("size"),
        F.posexplode(F.slice("ordered", F.lit(1), size - _at_least(size * threshold) + 1)).alias("place", "entry")
    ).select("city_key", "name_key", "size", "place", F.col("entry.gram").alias("gram"))
    a, b = (listed.select("city_key", "gram", F.col("name_key").alias(f"name_{x}"), F.col("size").alias(f"size_{x}"),
                          F.col("place").alias(f"place_{x}")) for x in "ab")
    common = _at_least((F.col("size_a") + F.col("size_b")) * (threshold / (1 + threshold)))
    met = a.join(b, ["city_key", "gram"]).where(
        (F.col("name_a") < F.col("name_b")) & (F.col("place_a") + common <= F.col("size_a"))
        & (F.col("place_b") + common <= F.col("size_b"))).select("city_key", "name_a", "name_b").distinct()
    for x in "ab":
        met = met.join(grams.select("city_key", F.col("name_key").alias(f"name_{x}"), F.col("grams").alias(f"grams_{x}")),
                       ["city_key", f"name_{x}"])
    similarity = F.size(F.array_intersect("grams_a", "grams_b")) / F.size(F.array_union("grams_a", "grams_b"))
    return met.select("city_key", "name_a", "name_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def _at_least(number: Column) -> Column:
    """The least whole number that is not below ``number``, small errors of floating point left aside."""
    return F.ceil(number - 1e-9).cast("int")


def similar_accounts(accounts: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of live accounts of one city whose names share most trigrams: (id_a, id_b, similarity).

    Similarity is the share of trigrams that both names have among those that either has. Equal names,
    case and blanks aside, have similarity 1, however short. Different accounts with one name are
    compared with other names once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1: {threshold}")
    live = accounts.where(F.col("IsDeleted") == 0).select(
        "Id", normalized_key("Name").alias("name_key"), F.coalesce(normalized_key("BillingCity"), F.lit("")).alias("city_key"))
    a, b = (live.select("city_key", F.col("name_key").alias(f"name_{x}"), F.col("Id").alias(f"id_{x}")) for x in "ab")
    near = _similar_names(live.select("city_key", "name_key").distinct(), threshold).join(a, ["city_key", "name_a"]).join(
        b, ["city_key", "name_b"]).select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"),
                                          "similarity")
    same = a.withColumnRenamed("name_a", "name").join(b.withColumnRenamed("name_b", "name"), ["city_key", "name"]).where(
        "id_a < id_b").select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return near.unionByName(same)


# ---------------------------------------------------------------- the same results in DuckDB SQL, for the tests

_MOMENT_SQL = """CASE WHEN regexp_matches(substr({0}, 1, 19), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
  THEN try_cast(replace(substr({0}, 1, 19), 'T', ' ') AS TIMESTAMP) END"""

REP_VISIT_OVERLAPS_SQL = f"""WITH t AS (
  SELECT Id, OwnerId, {_MOMENT_SQL.format("ArrivalTime")} AS arrived, {_MOMENT_SQL.format("DepartureTime")} AS departed FROM waypoints
),
v AS (
  SELECT Id, OwnerId, coalesce(arrived, departed) AS s, coalesce(departed, arrived) AS e FROM t
  WHERE OwnerId IS NOT NULL AND coalesce(arrived, departed) <= coalesce(departed, arrived)
)
SELECT a.Id AS visit_a, b.Id AS visit_b, a.OwnerId AS owner_id, greatest(a.s, b.s) AS starts, least(a.e, b.e) AS ends
FROM v a JOIN v b ON a.OwnerId = b.OwnerId AND a.Id < b.Id AND a.s < b.e AND b.s < a.e"""

SIMILAR_ACCOUNTS_SQL = r"""WITH k AS (
  SELECT Id, trim(regexp_replace(lower(Name), '\s+', ' ', 'g')) AS name_key,
    coalesce(trim(regexp_replace(lower(BillingCity), '\s+', ' ', 'g')), '') AS city_key
  FROM accounts WHERE IsDeleted = 0
),
g AS (SELECT *, list_distinct([substr(name_key, i, 3) FOR i IN range(1, length(name_key) - 1)]) AS grams FROM k),
p AS (
  SELECT a.Id AS id_a, b.Id AS id_b, CASE WHEN a.name_key = b.name_key THEN 1.0::DOUBLE
    ELSE len(list_intersect(a.grams, b.grams)) / len(list_distinct(list_concat(a.grams, b.grams))) END AS similarity
  FROM g a JOIN g b ON a.city_key = b.city_key AND a.Id < b.Id
)
SELECT id_a, id_b, similarity FROM p WHERE similarity >= 0.6"""
