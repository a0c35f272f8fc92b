"""Legacy-equipment upgrade radar: which clinics still run the legacy system family.

The radar is one conditional aggregate over assets per account (units,
serials, install range, other systems) plus one over external upgrade deals,
joined to the live accounts that qualify. Upgrade state, install age, call
lists, in-flight deals and hygiene checks are projections and small
aggregates over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import count_true, iso_date, equals_one, is_one, non_blank, usable_date, years_between
from crmscope.operators.pipeline import won_totals_by_account

# Installed-system family the radar looks for (matched as a case-blind substring).
LEGACY_PATTERN = "velionone"
# External deal stages ordered by closeness to signing; any other stage ranks 99.
STAGE_RANKS = (("Close (Proposal)", 0), ("Prove", 1), ("Prove (Demo)", 2), ("Prospecting", 3))
STALE_DAYS = 180


def _matches(c: str, pattern: str):
    return F.coalesce(F.lower(F.col(c)).contains(pattern.lower()), F.lit(False))


def upgrade_radar(
    accounts: DataFrame,
    assets: DataFrame,
    opportunities: DataFrame,
    users: DataFrame,
    upgrade_deals: DataFrame,
    pattern: str = LEGACY_PATTERN,
) -> DataFrame:
    """Live clinics running the legacy family by own system or by a live asset, with unit and deal facts."""
    live_assets = assets.where(F.col("IsDeleted") == 0).where(F.col("AccountId").isNotNull())
    legacy = _matches("Ultrasound_System", pattern)
    serial = F.coalesce(F.col("SerialNumber"), F.col("AssetSerialNumber"))
    per_account_assets = live_assets.groupBy(F.col("AccountId").alias("account_id")).agg(
        count_true(legacy).alias("legacy_units"),
        F.collect_list(F.when(legacy, serial)).alias("_serials"),
        F.min(F.when(legacy, F.col("InstallDate"))).alias("first_install"),
        F.max(F.when(legacy, F.col("InstallDate"))).alias("last_install"),
        count_true(F.col("Ultrasound_System").isNotNull() & (F.col("Ultrasound_System") != "") & ~legacy).alias(
            "other_units"
        ),
    )
    deals = upgrade_deals.groupBy(F.col("AccountId").alias("account_id")).agg(
        count_true(F.col("status") == "in_flight").alias("in_flight_deals"),
        count_true(F.col("status") == "installed").alias("_installed_deals"),
        F.min(F.when(non_blank("hs_system"), F.col("hs_system"))).alias("hs_system"),
    )
    acc = accounts.where(F.col("IsDeleted") == 0).select(
        F.col("Id").alias("account_id"),
        F.col("Name").alias("clinic"),
        F.col("BillingState").alias("state"),
        F.col("BillingCity").alias("city"),
        F.col("Partner").alias("partner"),
        F.col("Ultrasound_System").alias("primary_system"),
        F.col("US_Install_Date").alias("primary_install"),
        "OwnerId",
        _matches("Ultrasound_System", pattern).alias("_own_match"),
    )
    owners = users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("owner"))
    rows = acc.join(per_account_assets, "account_id", "left").where(
        F.col("_own_match") | F.coalesce(F.col("legacy_units") > 0, F.lit(False))
    )
    rows = (
        rows.join(won_totals_by_account(opportunities), "account_id", "left")
        .join(deals, "account_id", "left")
        .join(owners, "OwnerId", "left")
    )
    # collect_list leaves NULL serials out already.
    serials = F.array_sort(F.coalesce(F.col("_serials"), F.array()))
    return rows.select(
        "account_id", "clinic", "state", "city", "partner", "primary_system", "primary_install", "owner",
        F.coalesce(F.col("legacy_units"), F.lit(0)).cast("bigint").alias("legacy_units"),
        F.when(F.size(serials) > 0, F.array_join(serials, ", ")).alias("serials"),
        "first_install", "last_install",
        F.coalesce(F.col("other_units"), F.lit(0)).cast("bigint").alias("other_units"),
        F.coalesce(F.col("won_total"), F.lit(0.0)).cast("double").alias("lifetime_won"),
        F.when(F.col("in_flight_deals") > 0, F.lit("in_flight"))
        .when(F.col("_installed_deals") > 0, F.lit("installed"))
        .alias("hs_status"),
        "hs_system",
        F.coalesce(F.col("in_flight_deals"), F.lit(0)).cast("bigint").alias("in_flight_deals"),
    )


def with_upgrade_state(radar: DataFrame) -> DataFrame:
    """Radar rows with already_upgraded and the first reason for it.

    A clinic has upgraded when it has other systems on site, an externally reported system, or an
    upgrade deal in flight.
    """
    other = F.coalesce(F.col("other_units") > 0, F.lit(False))
    external = F.col("hs_system").isNotNull()
    in_flight = F.coalesce(F.col("hs_status") == "in_flight", F.lit(False))
    return radar.select(
        "*",
        (other | external | in_flight).alias("already_upgraded"),
        F.when(other, F.lit("other_units"))
        .when(external, F.lit("external_system"))
        .when(in_flight, F.lit("in_flight"))
        .alias("reason"),
    )


def with_install_age(radar: DataFrame, as_of: str = "2026-06-23") -> DataFrame:
    """Radar rows with the first legacy install (else the primary one) and the years since, halves away from 0."""
    d = F.coalesce(usable_date("first_install"), usable_date("primary_install"))
    return radar.select(
        "*", d.alias("install_date"), years_between(d, F.lit(as_of).cast("date")).alias("years_installed")
    )


def upgrade_state(radar: DataFrame) -> DataFrame:
    """Whether each radar clinic has already upgraded, and why it counts as such."""
    return with_upgrade_state(radar).select("account_id", "already_upgraded", "reason")


def install_age(radar: DataFrame, as_of: str = "2026-06-23") -> DataFrame:
    """Install date and years since then of each radar clinic."""
    return with_install_age(radar, as_of).select("account_id", "install_date", "years_installed")


def radar_kpis(radar: DataFrame) -> DataFrame:
    """Headline counts of the radar in one row."""
    return with_upgrade_state(radar).agg(
        F.count(F.lit(1)).alias("clinics"),
        count_true(~F.col("already_upgraded")).alias("need_upgrade"),
        count_true(F.col("hs_status") == "installed").alias("hs_installed"),
        count_true(F.col("hs_status") == "in_flight").alias("hs_in_flight"),
        count_true(is_one("partner")).alias("active_partners"),
        F.coalesce(F.sum("legacy_units"), F.lit(0)).cast("bigint").alias("legacy_units"),
    )


def radar_by_territory(radar: DataFrame, accounts: DataFrame) -> DataFrame:
    """Radar clinics, clinics needing upgrade, legacy units and lifetime won per sales territory."""
    territory = accounts.select(F.col("Id").alias("account_id"), F.col("Territory").alias("territory"))
    rows = with_upgrade_state(radar).join(territory, "account_id", "left")
    return rows.groupBy("territory").agg(
        F.count(F.lit(1)).alias("clinics"),
        count_true(~F.col("already_upgraded")).alias("need_upgrade"),
        F.coalesce(F.sum("legacy_units"), F.lit(0)).cast("bigint").alias("legacy_units"),
        F.coalesce(F.sum("lifetime_won"), F.lit(0.0)).cast("double").alias("lifetime_won"),
    )


CALL_LIST_COLUMNS = (
    "account_id", "clinic", "street", "city", "state", "owner", "years_installed", "last_osr_visit", "phone", "email",
)


def upgrade_call_list(
    radar: DataFrame,
    accounts: DataFrame,
    as_of: str = "2026-06-23",
    states: list[str] | None = None,
    owners: list[str] | None = None,
    partner_only: bool = True,
    hide_upgraded: bool = True,
) -> DataFrame:
    """Radar clinics to call about an upgrade, oldest installs first, then by lifetime revenue."""
    contact = accounts.select(
        F.col("Id").alias("account_id"), F.col("BillingStreet").alias("street"), F.col("Phone").alias("phone"),
        F.col("Email").alias("email"), F.col("Last_OSR_Call_Visit").alias("last_osr_visit"),
    )
    rows = with_install_age(with_upgrade_state(radar), as_of).join(contact, "account_id", "left")
    if states:
        rows = rows.where(F.col("state").isin(*states))
    if owners:
        rows = rows.where(F.col("owner").isin(*owners))
    if partner_only:
        rows = rows.where(equals_one("partner"))
    if hide_upgraded:
        rows = rows.where(~F.col("already_upgraded"))
    return rows.orderBy(F.col("years_installed").desc_nulls_last(), F.col("lifetime_won").desc_nulls_last(),
                        F.col("account_id")).select(*CALL_LIST_COLUMNS)


def stage_rank(stage: str):
    expr = F.lit(99)
    for name, rank in reversed(STAGE_RANKS):
        expr = F.when(F.col(stage) == name, F.lit(rank)).otherwise(expr)
    return expr


def deals_in_flight(radar: DataFrame, upgrade_deals: DataFrame, as_of: str = "2026-06-23") -> DataFrame:
    """Open external upgrade deals on radar clinics: days open, stale/duplicate warnings, stage closeness."""
    deals = upgrade_deals.where(F.col("status") == "in_flight").select(
        F.col("hs_deal_id").alias("deal_id"), F.col("AccountId").alias("account_id"),
        F.col("hs_deal_product").alias("product"), F.col("hs_deal_stage").alias("stage"),
        F.col("hs_deal_amount").alias("amount"), iso_date("hs_deal_createdate").alias("_created"),
    )
    clinics = radar.select("account_id", "clinic", "state", "owner", F.col("in_flight_deals").alias("_open"))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("_created"))
    return deals.join(clinics, "account_id", "inner").select(
        "deal_id", "account_id", "clinic", "state", "owner", "product", "stage", "amount",
        days.alias("days_open"),
        F.coalesce(days > STALE_DAYS, F.lit(False)).alias("stale"),
        (F.col("_open") > 1).alias("duplicate"),
        stage_rank("stage").alias("stage_rank"),
        F.col("_open").alias("open_deals"),
    )


def deal_hygiene(in_flight: DataFrame) -> DataFrame:
    """In-flight deals needing attention: stale, one of several open deals on a clinic, or both."""
    return in_flight.where(F.col("stale") | F.col("duplicate")).select(
        "deal_id", "account_id",
        F.when(F.col("stale") & F.col("duplicate"), F.lit("stale; duplicate"))
        .when(F.col("stale"), F.lit("stale"))
        .otherwise(F.lit("duplicate"))
        .alias("warning"),
        "days_open", "open_deals",
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

RADAR_CTE = """la AS (
  SELECT *, coalesce(contains(lower(Ultrasound_System), 'velionone'), false) AS legacy
  FROM assets WHERE IsDeleted = 0 AND AccountId IS NOT NULL
),
ag AS (
  SELECT AccountId, count(*) FILTER (WHERE legacy) AS legacy_units,
    string_agg(coalesce(SerialNumber, AssetSerialNumber), ', ' ORDER BY coalesce(SerialNumber, AssetSerialNumber))
      FILTER (WHERE legacy) AS serials,
    min(InstallDate) FILTER (WHERE legacy) AS first_install, max(InstallDate) FILTER (WHERE legacy) AS last_install,
    count(*) FILTER (WHERE Ultrasound_System IS NOT NULL AND Ultrasound_System <> '' AND NOT legacy) AS other_units
  FROM la GROUP BY 1
),
won AS (SELECT AccountId, sum(Amount) AS w FROM opportunities WHERE IsWon = 1 GROUP BY 1),
d AS (
  SELECT AccountId, count(*) FILTER (WHERE status = 'in_flight') AS in_flight_deals,
    count(*) FILTER (WHERE status = 'installed') AS installed_deals,
    min(hs_system) FILTER (WHERE trim(hs_system) <> '') AS hs_system
  FROM upgrade_deals GROUP BY 1
),
radar AS (
  SELECT a.Id AS account_id, a.Name AS clinic, a.BillingState AS state, a.BillingCity AS city, a.Partner AS partner,
    a.Ultrasound_System AS primary_system, a.US_Install_Date AS primary_install, u.Name AS owner,
    CAST(coalesce(ag.legacy_units, 0) AS BIGINT) AS legacy_units, ag.serials, ag.first_install, ag.last_install,
    CAST(coalesce(ag.other_units, 0) AS BIGINT) AS other_units, CAST(coalesce(won.w, 0) AS DOUBLE) AS lifetime_won,
    CASE WHEN d.in_flight_deals > 0 THEN 'in_flight' WHEN d.installed_deals > 0 THEN 'installed' END AS hs_status,
    d.hs_system, CAST(coalesce(d.in_flight_deals, 0) AS BIGINT) AS in_flight_deals,
    a.Territory, a.BillingStreet, a.Phone, a.Email, a.Last_OSR_Call_Visit
  FROM accounts a LEFT JOIN ag ON ag.AccountId = a.Id LEFT JOIN won ON won.AccountId = a.Id
  LEFT JOIN d ON d.AccountId = a.Id LEFT JOIN users u ON u.Id = a.OwnerId
  WHERE a.IsDeleted = 0
    AND (coalesce(contains(lower(a.Ultrasound_System), 'velionone'), false) OR coalesce(ag.legacy_units, 0) > 0)
),
state AS (
  SELECT account_id,
    (other_units > 0 OR hs_system IS NOT NULL OR coalesce(hs_status = 'in_flight', false)) AS already_upgraded,
    CASE WHEN other_units > 0 THEN 'other_units' WHEN hs_system IS NOT NULL THEN 'external_system'
         WHEN hs_status = 'in_flight' THEN 'in_flight' END AS reason
  FROM radar
),
age AS (
  SELECT account_id, install_date,
    round(datediff('day', install_date, DATE '2026-06-23') / 365.25, 1) AS years_installed
  FROM (
    SELECT account_id, coalesce(
      CASE WHEN trim(first_install) <> '' AND lower(trim(first_install)) <> 'nan' AND length(first_install) >= 10
           AND regexp_matches(substr(first_install, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_cast(substr(first_install, 1, 10) AS DATE) END,
      CASE WHEN trim(primary_install) <> '' AND lower(trim(primary_install)) <> 'nan' AND length(primary_install) >= 10
           AND regexp_matches(substr(primary_install, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_cast(substr(primary_install, 1, 10) AS DATE) END) AS install_date
    FROM radar)
),
flight AS (
  SELECT g.hs_deal_id AS deal_id, g.AccountId AS account_id, r.clinic, r.state, r.owner,
    g.hs_deal_product AS product, g.hs_deal_stage AS stage, g.hs_deal_amount AS amount,
    CAST(datediff('day', CASE WHEN regexp_matches(substr(g.hs_deal_createdate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_cast(substr(g.hs_deal_createdate, 1, 10) AS DATE) END, DATE '2026-06-23') AS INTEGER) AS days_open,
    r.in_flight_deals AS open_deals
  FROM upgrade_deals g JOIN radar r ON r.account_id = g.AccountId WHERE g.status = 'in_flight'
)"""

UPGRADE_RADAR_SQL = f"""WITH {RADAR_CTE}
SELECT account_id, clinic, state, city, partner, primary_system, primary_install, owner, legacy_units, serials,
  first_install, last_install, other_units, lifetime_won, hs_status, hs_system, in_flight_deals FROM radar"""

UPGRADE_STATE_SQL = f"""WITH {RADAR_CTE}
SELECT account_id, already_upgraded, reason FROM state"""

INSTALL_AGE_SQL = f"""WITH {RADAR_CTE}
SELECT account_id, install_date, years_installed FROM age"""

RADAR_KPIS_SQL = f"""WITH {RADAR_CTE}
SELECT count(*) AS clinics, count(*) FILTER (WHERE NOT s.already_upgraded) AS need_upgrade,
  count(*) FILTER (WHERE r.hs_status = 'installed') AS hs_installed,
  count(*) FILTER (WHERE r.hs_status = 'in_flight') AS hs_in_flight,
  count(*) FILTER (WHERE r.partner = 1) AS active_partners, CAST(coalesce(sum(r.legacy_units), 0) AS BIGINT) AS legacy_units
FROM radar r JOIN state s USING (account_id)"""

RADAR_BY_TERRITORY_SQL = f"""WITH {RADAR_CTE}
SELECT r.Territory AS territory, count(*) AS clinics, count(*) FILTER (WHERE NOT s.already_upgraded) AS need_upgrade,
  CAST(sum(r.legacy_units) AS BIGINT) AS legacy_units, CAST(sum(r.lifetime_won) AS DOUBLE) AS lifetime_won
FROM radar r JOIN state s USING (account_id) GROUP BY 1"""

UPGRADE_CALL_LIST_SQL = f"""WITH {RADAR_CTE}
SELECT r.account_id, r.clinic, r.BillingStreet AS street, r.city, r.state, r.owner, g.years_installed,
  r.Last_OSR_Call_Visit AS last_osr_visit, r.Phone AS phone, r.Email AS email
FROM radar r JOIN state s USING (account_id) JOIN age g USING (account_id)
WHERE r.partner = 1 AND NOT s.already_upgraded
ORDER BY g.years_installed DESC NULLS LAST, r.lifetime_won DESC NULLS LAST, r.account_id"""

DEALS_IN_FLIGHT_SQL = f"""WITH {RADAR_CTE}
SELECT deal_id, account_id, clinic, state, owner, product, stage, amount, days_open,
  coalesce(days_open > 180, false) AS stale, open_deals > 1 AS duplicate,
  CASE stage WHEN 'Close (Proposal)' THEN 0 WHEN 'Prove' THEN 1 WHEN 'Prove (Demo)' THEN 2
             WHEN 'Prospecting' THEN 3 ELSE 99 END AS stage_rank
FROM flight"""

DEAL_HYGIENE_SQL = f"""WITH {RADAR_CTE}
SELECT deal_id, account_id,
  CASE WHEN coalesce(days_open > 180, false) AND open_deals > 1 THEN 'stale; duplicate'
       WHEN coalesce(days_open > 180, false) THEN 'stale' ELSE 'duplicate' END AS warning,
  days_open, open_deals
FROM flight WHERE coalesce(days_open > 180, false) OR open_deals > 1"""
