"""Account-level views: search, header, flags, contract countdowns and name duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import all_of, any_of, iso_date, is_one, join_non_empty, non_blank, non_empty
from crmscope.operators.pipeline import won_totals_by_account


def live_contact_counts(contacts: DataFrame) -> DataFrame:
    return (
        contacts.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull())
        .groupBy(F.col("AccountId").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("live_contacts"))
    )


def opportunity_counts(opportunities: DataFrame) -> DataFrame:
    return (
        opportunities.where(F.col("AccountId").isNotNull())
        .groupBy(F.col("AccountId").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("opportunities"))
    )


def account_search(
    accounts: DataFrame,
    contacts: DataFrame,
    opportunities: DataFrame,
    term: str = "ridge",
    state: str | None = None,
    partner: str | None = None,
    system: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Find live accounts by a literal, case-blind text in five columns, with optional facets.

    ``partner`` is 'Partner' or 'Non-Partner'; either drops accounts whose
    Partner flag is NULL. Adds live contact count, opportunity count and won
    total; ``total_matches`` is the number of matches before the limit. The
    first ``limit`` rows by Partner (NULL last), lower-cased name, then Id.
    """
    needle = term.lower()
    conds = [F.col("IsDeleted") == 0]
    if needle:
        conds.append(
            any_of([F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
                    for c in ("Name", "Hospital_ID", "BillingCity", "Phone", "Id")])
        )
    if state is not None:
        conds.append(F.col("BillingState") == state)
    if system is not None:
        conds.append(F.col("Ultrasound_System") == system)
    if partner == "Partner":
        conds.append(F.col("Partner") == 1)
    elif partner == "Non-Partner":
        conds.append(F.col("Partner") == 0)
    elif partner is not None:
        raise ValueError("partner must be 'Partner', 'Non-Partner' or None")
    hits = accounts.where(all_of(conds)).select(
        "Id", "Name", "Partner", "Hospital_ID", "BillingState", "BillingCity", "Phone", "US_Install_Date",
        "Ultrasound_System",
    )
    ids = hits.select(F.col("Id").alias("account_id"))
    # Aggregate only the matching accounts' children (semi-join first), then attach.
    con = live_contact_counts(contacts.join(ids.withColumnRenamed("account_id", "AccountId"), "AccountId", "left_semi"))
    opp_src = opportunities.join(ids.withColumnRenamed("account_id", "AccountId"), "AccountId", "left_semi")
    opp = opportunity_counts(opp_src)
    won = won_totals_by_account(opp_src)
    rows = (
        hits.join(con, hits["Id"] == con["account_id"], "left").drop("account_id")
        .join(opp, hits["Id"] == opp["account_id"], "left").drop("account_id")
        .join(won, hits["Id"] == won["account_id"], "left").drop("account_id")
    )
    top = (
        rows.orderBy(F.col("Partner").desc_nulls_last(), F.lower(F.col("Name")).asc_nulls_first(), F.col("Id").asc())
        .limit(limit)
    )
    # The true number of matches, as a scalar subquery evaluated once (not capped by the limit).
    total = hits.select(F.count(F.lit(1))).scalar()
    return top.select(
        "Id", "Name", "Partner", "Hospital_ID", "BillingState", "BillingCity", "Phone", "US_Install_Date",
        "Ultrasound_System",
        F.coalesce(F.col("live_contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        F.coalesce(F.col("opportunities"), F.lit(0)).cast("bigint").alias("opportunities"),
        F.coalesce(F.col("won_total"), F.lit(0.0)).cast("double").alias("won_total"),
        total.alias("total_matches"),
    )


def facet_values(accounts: DataFrame) -> DataFrame:
    """Distinct non-empty BillingState ('state') and Ultrasound_System ('system') values, as stored."""
    pairs = accounts.select(
        F.explode(
            F.array(
                F.struct(F.lit("state").alias("facet"), F.col("BillingState").alias("value")),
                F.struct(F.lit("system").alias("facet"), F.col("Ultrasound_System").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    return pairs.where(non_empty("value")).distinct()


def account_profile(accounts: DataFrame, users: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Header of every account: parent or corporate group, owner with inactive mark, totals, address."""
    acc = accounts.select(
        F.col("Id").alias("account_id"), "ParentId", "Corporate_Group", "OwnerId",
        "BillingStreet", "BillingCity", "BillingState", "BillingPostalCode",
    )
    parents = accounts.select(F.col("Id").alias("ParentId"), F.col("Name").alias("_parent_name"),
                              F.lit(True).alias("_parent_hit"))
    owners = users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("_owner_name"),
                          F.col("IsActive").alias("_owner_active"), F.lit(True).alias("_owner_hit"))
    has_parent = non_empty("ParentId")
    parent_label = F.when(
        has_parent,
        F.when(F.col("_parent_hit"), F.coalesce(F.col("_parent_name"), F.col("ParentId"))),
    ).otherwise(F.when(non_empty("Corporate_Group"), F.col("Corporate_Group")))
    owner_label = F.when(
        F.col("_owner_hit"),
        F.concat(
            F.col("_owner_name"),
            F.when(F.coalesce(F.col("_owner_active") != 1, F.lit(True)), F.lit(" (inactive)")).otherwise(F.lit("")),
        ),
    )
    rows = (
        acc.join(parents, "ParentId", "left")
        .join(owners, "OwnerId", "left")
        .join(won_totals_by_account(opportunities), "account_id", "left")
        .join(live_contact_counts(contacts), "account_id", "left")
        .join(opportunity_counts(opportunities), "account_id", "left")
    )
    return rows.select(
        "account_id",
        parent_label.alias("parent_label"),
        owner_label.alias("owner_label"),
        F.coalesce(F.col("won_total"), F.lit(0.0)).cast("double").alias("won_total"),
        F.coalesce(F.col("live_contacts"), F.lit(0)).cast("bigint").alias("live_contacts"),
        F.coalesce(F.col("opportunities"), F.lit(0)).cast("bigint").alias("opportunities"),
        join_non_empty(", ", F.col("BillingStreet"), F.col("BillingCity"), F.col("BillingState"),
                       F.col("BillingPostalCode")).alias("address"),
    )


def account_flags(accounts: DataFrame) -> DataFrame:
    """Status flags of each account in long form; tier, specialty and package carry their text."""
    flags = [
        ("vip", is_one("VIP"), None),
        ("past_due", is_one("Past_Due"), None),
        ("compliant", is_one("Compliant"), None),
        ("non_compliant", F.coalesce((F.col("Compliant") == 0) & (F.col("Partner") == 1), F.lit(False)), None),
        ("has_ultrasound", is_one("Has_Ultrasound"), None),
        ("tier", non_empty("Clinic_Performance_Tier"), "Clinic_Performance_Tier"),
        ("specialty", non_empty("Practice_Specialty"), "Practice_Specialty"),
        ("package", non_blank("Scan_Package"), "Scan_Package"),
    ]
    entries = F.array(
        *[
            F.when(
                cond,
                F.struct(F.lit(name).alias("flag"),
                         (F.col(value) if value else F.lit(None).cast("string")).alias("value")),
            )
            for name, cond, value in flags
        ]
    )
    return accounts.select(F.col("Id").alias("account_id"), F.explode(entries).alias("e")).where(
        F.col("e").isNotNull()
    ).select("account_id", "e.flag", "e.value")


# Contract end dates of an account and the name of each kind.
CONTRACT_END_DATES = (
    ("package", "Scan_Package_End_Date"),
    ("ema_support", "EMA_Support_End_Date"),
    ("ema_hardware", "EMA_Hardware_End_Date"),
)


def countdown_band(days):
    return (
        F.when(days < 0, F.lit("overdue")).when(days < 30, F.lit("warn")).when(days < 90, F.lit("info"))
        .otherwise(F.lit("far"))
    )


def contract_countdown(accounts: DataFrame, as_of: str = "2026-06-22") -> DataFrame:
    """Days from ``as_of`` to each readable contract end date, with an urgency band."""
    ends = F.array(
        *[F.struct(F.lit(kind).alias("kind"), iso_date(c).alias("end_date")) for kind, c in CONTRACT_END_DATES]
    )
    rows = accounts.select(F.col("Id").alias("account_id"), F.explode(ends).alias("e")).select(
        "account_id", "e.kind", "e.end_date"
    ).where(F.col("end_date").isNotNull())
    days = F.datediff(F.col("end_date"), F.lit(as_of).cast("date"))
    return rows.withColumn("days", days).withColumn("band", countdown_band(F.col("days")))


def normalized_key(c: str):
    """Lower-cased, trimmed, inner white-space runs made one blank (accents kept)."""
    return F.trim(F.regexp_replace(F.lower(F.col(c)), r"\s+", " "))


def account_name_duplicates(accounts: DataFrame) -> DataFrame:
    """Groups of live accounts with equal normalised name and city: likely the same clinic twice."""
    keyed = accounts.where(F.col("IsDeleted") == 0).select(
        normalized_key("Name").alias("name_key"),
        F.coalesce(normalized_key("BillingCity"), F.lit("")).alias("city_key"),
        F.col("Id"),
    )
    groups = keyed.groupBy("name_key", "city_key").agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("Id")).alias("_ids")
    )
    return groups.where(F.col("accounts") >= 2).select(
        "name_key", "city_key", "accounts", F.array_join("_ids", ",").alias("ids")
    )


def count_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("account_id")).agg(F.count(F.lit(1)).alias(name))


def live_asset_counts(assets: DataFrame) -> DataFrame:
    return count_rows(assets.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull()), "AccountId",
                      "live_assets")


def case_counts(cases: DataFrame) -> DataFrame:
    return count_rows(cases.where(F.col("AccountId").isNotNull()), "AccountId", "cases")



def installed_assets(assets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Live equipment of each account: serial with fallback, contact name (deleted contacts too), competitor flag."""
    names = contacts.select(F.col("Id").alias("ContactId"), F.col("Name").alias("contact_name"))
    live = assets.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull())
    return live.join(names, "ContactId", "left").select(
        F.col("Id").alias("asset_id"),
        F.col("AccountId").alias("account_id"),
        F.col("Name").alias("name"),
        F.col("Ultrasound_System").alias("system"),
        F.coalesce(F.col("SerialNumber"), F.col("AssetSerialNumber")).alias("serial"),
        "contact_name",
        is_one("IsCompetitorProduct").alias("competitor"),
        F.col("InstallDate").alias("install_date"),
        F.col("Status").alias("status"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

ACCOUNT_SEARCH_SQL = """WITH hits AS (
  SELECT * FROM accounts WHERE IsDeleted = 0 AND (
    contains(lower(Name), 'ridge') OR contains(lower(Hospital_ID), 'ridge') OR contains(lower(BillingCity), 'ridge')
    OR contains(lower(Phone), 'ridge') OR contains(lower(Id), 'ridge'))
),
lc AS (SELECT AccountId, count(*) AS n FROM contacts WHERE IsDeleted = 0 GROUP BY 1),
oc AS (SELECT AccountId, count(*) AS n, sum(Amount) FILTER (WHERE IsWon = 1) AS w FROM opportunities GROUP BY 1)
SELECT h.Id, h.Name, h.Partner, h.Hospital_ID, h.BillingState, h.BillingCity, h.Phone, h.US_Install_Date,
  h.Ultrasound_System, coalesce(lc.n, 0) AS contacts, coalesce(oc.n, 0) AS opportunities,
  CAST(coalesce(oc.w, 0) AS DOUBLE) AS won_total, (SELECT count(*) FROM hits) AS total_matches
FROM hits h LEFT JOIN lc ON lc.AccountId = h.Id LEFT JOIN oc ON oc.AccountId = h.Id
ORDER BY h.Partner DESC NULLS LAST, lower(h.Name), h.Id LIMIT 500"""

FACET_VALUES_SQL = """SELECT DISTINCT facet, value FROM (
  SELECT 'state' AS facet, BillingState AS value FROM accounts
  UNION ALL SELECT 'system', Ultrasound_System FROM accounts
) WHERE value IS NOT NULL AND value <> ''"""

ACCOUNT_PROFILE_SQL = """WITH won AS (SELECT AccountId, sum(Amount) AS w FROM opportunities WHERE IsWon = 1 GROUP BY 1),
lc AS (SELECT AccountId, count(*) AS n FROM contacts WHERE IsDeleted = 0 GROUP BY 1),
oc AS (SELECT AccountId, count(*) AS n FROM opportunities GROUP BY 1)
SELECT a.Id AS account_id,
  CASE WHEN a.ParentId IS NOT NULL AND a.ParentId <> ''
       THEN CASE WHEN p.Id IS NOT NULL THEN coalesce(p.Name, a.ParentId) END
       ELSE CASE WHEN a.Corporate_Group <> '' THEN a.Corporate_Group END END AS parent_label,
  CASE WHEN u.Id IS NOT NULL THEN u.Name || CASE WHEN u.IsActive = 1 THEN '' ELSE ' (inactive)' END END
    AS owner_label,
  CAST(coalesce(won.w, 0) AS DOUBLE) AS won_total, coalesce(lc.n, 0) AS live_contacts,
  coalesce(oc.n, 0) AS opportunities,
  concat_ws(', ', nullif(a.BillingStreet, ''), nullif(a.BillingCity, ''), nullif(a.BillingState, ''),
            nullif(a.BillingPostalCode, '')) AS address
FROM accounts a LEFT JOIN accounts p ON p.Id = a.ParentId LEFT JOIN users u ON u.Id = a.OwnerId
LEFT JOIN won ON won.AccountId = a.Id LEFT JOIN lc ON lc.AccountId = a.Id LEFT JOIN oc ON oc.AccountId = a.Id"""

ACCOUNT_FLAGS_SQL = """SELECT Id AS account_id, 'vip' AS flag, CAST(NULL AS VARCHAR) AS value FROM accounts WHERE VIP = 1
UNION ALL SELECT Id, 'past_due', NULL FROM accounts WHERE Past_Due = 1
UNION ALL SELECT Id, 'compliant', NULL FROM accounts WHERE Compliant = 1
UNION ALL SELECT Id, 'non_compliant', NULL FROM accounts WHERE Compliant = 0 AND Partner = 1
UNION ALL SELECT Id, 'has_ultrasound', NULL FROM accounts WHERE Has_Ultrasound = 1
UNION ALL SELECT Id, 'tier', Clinic_Performance_Tier FROM accounts WHERE Clinic_Performance_Tier <> ''
UNION ALL SELECT Id, 'specialty', Practice_Specialty FROM accounts WHERE Practice_Specialty <> ''
UNION ALL SELECT Id, 'package', Scan_Package FROM accounts WHERE trim(Scan_Package) <> ''"""

_ISO = (
    "CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)

CONTRACT_COUNTDOWN_SQL = f"""WITH e AS (
  SELECT Id AS account_id, 'package' AS kind, {_ISO.format(c='Scan_Package_End_Date')} AS end_date FROM accounts
  UNION ALL SELECT Id, 'ema_support', {_ISO.format(c='EMA_Support_End_Date')} FROM accounts
  UNION ALL SELECT Id, 'ema_hardware', {_ISO.format(c='EMA_Hardware_End_Date')} FROM accounts
)
SELECT account_id, kind, end_date, CAST(datediff('day', DATE '2026-06-22', end_date) AS INTEGER) AS days,
  CASE WHEN datediff('day', DATE '2026-06-22', end_date) < 0 THEN 'overdue'
       WHEN datediff('day', DATE '2026-06-22', end_date) < 30 THEN 'warn'
       WHEN datediff('day', DATE '2026-06-22', end_date) < 90 THEN 'info' ELSE 'far' END AS band
FROM e WHERE end_date IS NOT NULL"""

ACCOUNT_NAME_DUPLICATES_SQL = r"""WITH k AS (
  SELECT trim(regexp_replace(lower(Name), '\s+', ' ', 'g')) AS name_key,
    coalesce(trim(regexp_replace(lower(BillingCity), '\s+', ' ', 'g')), '') AS city_key, Id
  FROM accounts WHERE IsDeleted = 0
)
SELECT name_key, city_key, count(*) AS accounts, string_agg(Id, ',' ORDER BY Id) AS ids
FROM k GROUP BY ALL HAVING count(*) >= 2"""

INSTALLED_ASSETS_SQL = """SELECT a.Id AS asset_id, a.AccountId AS account_id, a.Name AS name, a.Ultrasound_System AS system,
  coalesce(a.SerialNumber, a.AssetSerialNumber) AS serial, c.Name AS contact_name,
  coalesce(a.IsCompetitorProduct = 1, false) AS competitor, a.InstallDate AS install_date, a.Status AS status
FROM assets a LEFT JOIN contacts c ON c.Id = a.ContactId
WHERE a.IsDeleted = 0 AND a.AccountId IS NOT NULL"""
