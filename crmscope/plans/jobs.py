"""Runnable jobs: each takes a Spark session and a snapshot folder and returns the result DataFrame.

These are the entry points a scheduler calls. They read the export tables
with declared schemas (``Snapshot``) and compose the operators; jobs whose
result is reused (reach map, timeline, account detail) also write it as a
table keyed by account in the shared folder and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import text_to_timestamp
from crmscope.operators import accounts as acc_ops
from crmscope.operators import activity, channels, contacts as con_ops, dossier, feed, hierarchy, history, matching, merge, pipeline
from crmscope.operators import quality, radar, reach, search, stages
from crmscope import records
from crmscope.operators import scoring, touches
from crmscope.plans.account_360 import account_360 as build_account_360
from crmscope.plans.candidates import snapshot_candidates, snapshot_totals
from crmscope.plans.storage import recall, remember, run_path, state_path, store, store_keyed, store_sorted
from crmscope.sources import csv_export, incremental, typed_copy
from crmscope.sources.snapshot import SCHEMAS, Snapshot, declared_schema, exists, read_table, table_path


def _snap(spark: SparkSession, base: str) -> Snapshot:
    return Snapshot(spark, base)


# ---------------------------------------------------------------- accounts


def account_search(spark: SparkSession, base: str, term: str = "ridge", state: str | None = None,
                   partner: str | None = None, system: str | None = None, limit: int = 500) -> DataFrame:
    """Live accounts matching a text in five columns, with facets, counts and won total; first 500."""
    s = _snap(spark, base)
    return acc_ops.account_search(s.accounts, s.contacts, s.opportunities, term, state, partner, system, limit)


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-empty state and system values offered as search facets."""
    return acc_ops.facet_values(_snap(spark, base).accounts)


def snapshot_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One row of snapshot totals: live accounts and partners, live contacts, opportunities, tasks, won amount."""
    s = _snap(spark, base)
    return pipeline.snapshot_kpis(s.accounts, s.contacts, s.opportunities, s.tasks)


def account_profile(spark: SparkSession, base: str) -> DataFrame:
    """Header of every account: parent or group, owner, won total, live contacts, opportunities, address."""
    s = _snap(spark, base)
    return acc_ops.account_profile(s.accounts, s.users, s.contacts, s.opportunities)


def account_flags(spark: SparkSession, base: str) -> DataFrame:
    """Status flags of every account in long form."""
    return acc_ops.account_flags(_snap(spark, base).accounts)


def contract_countdown(spark: SparkSession, base: str, as_of: str = "2026-06-22") -> DataFrame:
    """Days until each account's package, support and hardware contract end dates, with a band."""
    return acc_ops.contract_countdown(_snap(spark, base).accounts, as_of)


def account_name_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of live accounts with the same normalised name and city."""
    return acc_ops.account_name_duplicates(_snap(spark, base).accounts)


def similar_accounts(spark: SparkSession, base: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of live clinics in one city with nearly the same name."""
    return matching.similar_accounts(_snap(spark, base).accounts, threshold)


def merge_clinics(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Write a copy of the snapshot to ``folder`` in which double entries of a clinic are one; return what was merged."""
    s = _snap(spark, base)
    tables = {name: _as_stored(s, name) for name in merge.REFERENCES}
    merged = store(merge.double_entries(tables["accounts"]), "merged_accounts")
    spelt = store(merge.listed_ids(tables["accounts"], merged), "merged_spellings")
    for name, rows in tables.items():
        merge.merged_copy(name, rows, merged, spelt).write.parquet(table_path(folder, name))
    return merge.clinic_merge(merged, merge.references(tables, merged, spelt))


def clinic_merge(spark: SparkSession, base: str) -> DataFrame:
    """Accounts merged into others, with the number of records moved; the merged tables are written to a new folder."""
    return merge_clinics(spark, base, run_path(spark, "clinic_merge"))


def installed_assets(spark: SparkSession, base: str) -> DataFrame:
    """Live equipment of every account with serial fallback, contact name and competitor flag."""
    s = _snap(spark, base)
    return acc_ops.installed_assets(s.assets, s.contacts)


def account_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Top-level account, depth and id path of every account (NULL on cycles)."""
    return hierarchy.account_hierarchy(_snap(spark, base).accounts)


def group_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Won amount, live contacts, members and tasks rolled up to each top-level account."""
    s = _snap(spark, base)
    tree = hierarchy.account_hierarchy(s.accounts)
    return hierarchy.group_rollup(tree, s.accounts, s.contacts, s.opportunities, s.tasks)


def account_edges(spark: SparkSession, base: str) -> DataFrame:
    """The reach map, stored bucketed by record id for the jobs that join on it."""
    s = _snap(spark, base)
    edges = reach.account_edges(s.accounts, s.contacts, s.opportunities, s.cases, s.tasks, s.assets)
    # Readers join on the record id (ParentId, WhatId, ... = record_id); bucketing by it lets them skip the
    # shuffle of the reach map, and it never piles one large account into a single writer task.
    path = run_path(spark, "account_edges")
    stored = store_keyed(edges, "account_edges", "record_id", path=path)
    remember(spark, "account_edges", _paths(s, *EDGE_TABLES), path)
    return stored


EDGE_TABLES = ("accounts", "contacts", "opportunities", "cases", "tasks", "assets")


def _paths(s: Snapshot, *tables: str) -> list[str]:
    return [table_path(s.base, t) for t in tables]


def _stored_edges(s: Snapshot) -> DataFrame:
    """The stored reach map of this snapshot; made first if there is none, or none since its tables changed."""
    path = recall(s.spark, "account_edges", _paths(s, *EDGE_TABLES))
    return s.spark.read.parquet(path) if path else account_edges(s.spark, s.base)


def orphan_records(spark: SparkSession, base: str) -> DataFrame:
    """Opportunities without a known account, with their amounts."""
    s = _snap(spark, base)
    return reach.orphan_records(s.opportunities, s.accounts)


# ---------------------------------------------------------------- contacts


def account_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Live contacts with an account and a display name."""
    return con_ops.account_contacts(_snap(spark, base).contacts)


def contact_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags of every live contact in long form."""
    return con_ops.contact_flags(_snap(spark, base).contacts)


def training_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Training progress of every live contact on the abdominal and cardiac tracks."""
    return con_ops.training_milestones(_snap(spark, base).contacts)


def contact_engagement(spark: SparkSession, base: str, since: str = "2025-06-01") -> DataFrame:
    """Engagement sums per live contact since a date; silent accounts left out."""
    s = _snap(spark, base)
    return con_ops.contact_engagement(s.contacts, s.contact_metrics, since)


def engagement_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly engagement per account over its live contacts."""
    s = _snap(spark, base)
    return con_ops.engagement_trend(s.contacts, s.contact_metrics)


def contact_email_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Addresses shared by several live contacts."""
    return con_ops.contact_email_collisions(_snap(spark, base).contacts)


def contact_last_touch(spark: SparkSession, base: str) -> DataFrame:
    """Tasks and calls aimed at each live contact, with the latest times."""
    s = _snap(spark, base)
    return con_ops.contact_last_touch(s.contacts, s.tasks, s.call_logs)


def contact_conversations(spark: SparkSession, base: str, gap_days: int = 7) -> DataFrame:
    """Calls and text messages with each live contact, grouped into conversations."""
    s = _snap(spark, base)
    return con_ops.contact_conversations(s.contacts, s.tasks, s.call_logs, s.sms_logs, gap_days)


# ---------------------------------------------------------------- pipeline


def opportunity_status(spark: SparkSession, base: str) -> DataFrame:
    """Opportunities labelled won, lost or open with the account's won total."""
    return pipeline.opportunity_status(_snap(spark, base).opportunities)


def lost_reason_mix(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The most frequent loss reasons per account."""
    return pipeline.lost_reason_mix(_snap(spark, base).opportunities, n)


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Opportunities, won opportunities and won amount over everything."""
    return pipeline.sales_kpis(_snap(spark, base).opportunities)


def won_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Won amount and count by close year."""
    return pipeline.won_by_year(_snap(spark, base).opportunities)


def top_won_accounts(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Leaderboard of accounts by won amount, unknown accounts kept as a group."""
    s = _snap(spark, base)
    return pipeline.top_won_accounts(s.opportunities, s.accounts, n)


def won_amount_cube(spark: SparkSession, base: str) -> DataFrame:
    """Won amount by territory, owner and year with all subtotals."""
    s = _snap(spark, base)
    return pipeline.won_amount_cube(s.opportunities, s.accounts)


def open_deals_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Open deals by stage with amounts."""
    return pipeline.open_deals_by_stage(_snap(spark, base).opportunities)


def win_rate_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Win rate and won amount of closed deals by lead source."""
    return pipeline.win_rate_by_source(_snap(spark, base).opportunities)


def owner_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Won deals and amount per opportunity owner."""
    s = _snap(spark, base)
    return pipeline.owner_leaderboard(s.opportunities, s.users)


def deal_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of won amounts per deal type."""
    return pipeline.deal_amount_quantiles(_snap(spark, base).opportunities)


def stage_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of recorded stage changes from old to new stage."""
    return pipeline.stage_transitions(_snap(spark, base).field_history)


# ---------------------------------------------------------------- touches


def task_kind(spark: SparkSession, base: str) -> DataFrame:
    """Touch kind of every distinct task."""
    return touches.task_kinds(_snap(spark, base).tasks)


def touch_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks reaching each account, with kind, time, owner and subject."""
    s = _snap(spark, base)
    return touches.touch_tasks(s.accounts, s.contacts, s.opportunities, s.tasks, leads=s.optional("leads"),
                               task_relations=s.optional("task_relations"))


def touch_calls(spark: SparkSession, base: str) -> DataFrame:
    """Dialer calls reaching each account by parent record or related-ids text."""
    s = _snap(spark, base)
    return touches.touch_calls(s.accounts, s.contacts, s.opportunities, s.call_logs).drop("title")


def touch_emails(spark: SparkSession, base: str) -> DataFrame:
    """Marketing e-mails to each account's live contacts, latest 300 per account."""
    s = _snap(spark, base)
    return touches.touch_emails(s.accounts, s.contacts, s.email_sends)


def touch_cases(spark: SparkSession, base: str) -> DataFrame:
    """Cases of each account as timeline touches."""
    s = _snap(spark, base)
    return touches.touch_cases(s.accounts, s.cases).drop("meta", "body")


def touch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Touches per account and kind before the timeline cap."""
    return touches.touch_counts(snapshot_totals(_snap(spark, base)))


def touch_timeline(spark: SparkSession, base: str, cap: int = 300) -> DataFrame:
    """The ranked touch timeline (300 per account), stored bucketed by account."""
    timeline = touches.touch_timeline(snapshot_candidates(_snap(spark, base)), cap)
    return store_keyed(timeline, "touch_timeline", "account_id")


def account_touch_recency(spark: SparkSession, base: str, as_of: str = "2026-03-25") -> DataFrame:
    """Last touch of every live account and days since, with a neglect band."""
    s = _snap(spark, base)
    return touches.account_touch_recency(s.accounts, snapshot_totals(s, as_of), as_of)


def rep_coverage(spark: SparkSession, base: str, as_of: str = "2026-03-25", window_days: int = 90) -> DataFrame:
    """Per account owner, how much of the book was touched lately."""
    s = _snap(spark, base)
    recency = touches.account_touch_recency(s.accounts, snapshot_totals(s, as_of), as_of)
    return touches.rep_coverage(s.accounts, recency, s.users, window_days)


def owner_handover(spark: SparkSession, base: str) -> DataFrame:
    """Clinics whose rep has left, each with the active rep who knows it best."""
    s = _snap(spark, base)
    return touches.owner_handover(s.accounts, s.users, s.contacts, s.opportunities, s.tasks)


def rep_visit_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Visits of one rep that overlap in time."""
    return matching.rep_visit_overlaps(_as_stored(_snap(spark, base), "waypoints"))


def call_related_ids(spark: SparkSession, base: str) -> DataFrame:
    """Record ids inside each call's related-ids text and the accounts they name."""
    s = _snap(spark, base)
    return touches.call_related_ids(s.call_logs, s.accounts)


def rep_activity_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tasks per owner, week and kind."""
    return touches.rep_activity_weekly(_snap(spark, base).tasks)


def touch_kind_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tasks per month and kind with the month's share."""
    return touches.touch_kind_by_month(_snap(spark, base).tasks)


def field_history_log(spark: SparkSession, base: str, cap: int = 500) -> DataFrame:
    """Latest 500 field changes per account with the acting user."""
    s = _snap(spark, base)
    return history.field_history_log(s.accounts, s.opportunities, s.contacts, s.cases, s.field_history, s.users, cap)


def account_360(spark: SparkSession, base: str) -> DataFrame:
    """The account detail page as one wide row per account, stored bucketed by account."""
    wide = build_account_360(_snap(spark, base))
    return store_keyed(wide, "account_360", "account_id")


# ---------------------------------------------------------------- all channels, deals and the feed


def _channel_touches(s: Snapshot, daily: dict[str, Column] | None = None) -> DataFrame:
    keys = channels.channel_touches(s.accounts, s.contacts, s.opportunities, s.tasks, s.call_logs, s.sms_logs,
                                    s.email_sends, _as_stored(s, "calendar_events"), _as_stored(s, "waypoints"), s.cases, daily)
    return store(keys, "channel_touches")


def _as_stored(s: Snapshot, name: str) -> DataFrame:
    return s.spark.read.parquet(table_path(s.base, name))


def touch_timeline_all_sources(spark: SparkSession, base: str, kinds: list[str] | None = None,
                               hide_empty: bool = False) -> DataFrame:
    """Every touch of each account from all eight channels, ranked newest first, with its text; stored by account.

    ``kinds`` keeps only these kinds, ``hide_empty`` leaves out touches without a body.
    """
    s = _snap(spark, base)
    keys = _channel_touches(s)
    texts = channels.channel_texts(s.tasks, s.call_logs, s.sms_logs, s.email_sends,
                                   _as_stored(s, "calendar_events"), _as_stored(s, "waypoints"), s.cases, s.users)
    if kinds is not None:
        keys = keys.where(F.col("kind").isin(*kinds))
    if hide_empty:
        keys = keys.join(texts.where(F.trim("body") != ""), "record_id", "left_semi")
    rows = channels.with_rank(keys).join(texts, "record_id").select(
        "account_id", "rank", "record_id", "kind", "touch_ts", "title", "details", "body")
    return store_sorted(rows, "channel_timeline", "account_id", "rank")


def deal_effort(spark: SparkSession, base: str) -> DataFrame:
    """Touches by channel that each closed deal took while it was open."""
    s = _snap(spark, base)
    return channels.deal_effort(s.opportunities, s.accounts, touches.parties(s.accounts, s.contacts),
                                _channel_touches(s, channels.touches_by_day()))


def deal_last_touch(spark: SparkSession, base: str) -> DataFrame:
    """The last contact with the clinic before each closed deal closed, from all eight channels."""
    s = _snap(spark, base)
    return channels.deal_last_touch(s.opportunities, s.accounts, touches.parties(s.accounts, s.contacts),
                                    _channel_touches(s, channels.last_of_day()))


def account_dossier(spark: SparkSession, base: str) -> DataFrame:
    """The detail page of every account as one nested document, also written as JSON, one line each."""
    s = _snap(spark, base)
    pages = store(dossier.account_dossier(s.accounts, s.contacts, s.opportunities, s.assets, s.cases,
                                          _as_stored(s, "waypoints")), "account_dossier")
    pages.write.option("ignoreNullFields", "false").json(run_path(spark, "account_dossier_json"))
    return pages


def campaign_influence(spark: SparkSession, base: str) -> DataFrame:
    """Clinics reached and deals won afterwards, per marketing e-mail."""
    s = _snap(spark, base)
    return channels.campaign_influence(s.accounts, s.contacts, s.opportunities, s.email_sends)


def stage_durations(spark: SparkSession, base: str, as_of: str = "2026-03-25") -> DataFrame:
    """Days that every deal has spent in each stage."""
    s = _snap(spark, base)
    return stages.stage_durations(s.opportunities, s.field_history, as_of)


def deals_as_of(spark: SparkSession, base: str, as_of: str = "2025-03-25") -> DataFrame:
    """Every deal as it stood at the end of an earlier day."""
    s = _snap(spark, base)
    return stages.deals_as_of(s.opportunities, s.field_history, as_of)


def activity_feed_counts(spark: SparkSession, base: str) -> DataFrame:
    """Feed posts, tracked changes and comments per account and month."""
    s = _snap(spark, base)
    return feed.activity_feed_counts(_stored_edges(s), _as_stored(s, "feed_posts"))


def text_index(spark: SparkSession, base: str) -> DataFrame:
    """How many records of each account hold each word; stored sorted by word, for ``search.accounts_that_mention``."""
    s = _snap(spark, base)
    reached = search.account_texts(s.accounts, s.contacts, s.opportunities, s.tasks, s.call_logs, s.cases, s.sms_logs)
    index = search.text_index(store(reached, "account_texts"), _stored_edges(s), s.tasks, s.call_logs, s.cases, s.sms_logs, _as_stored(s, "feed_posts"))
    return store_sorted(index, "text_index", "word", "account_id")


def record_search(spark: SparkSession, base: str, term: str = "renewal q") -> DataFrame:
    """Tasks, calls and cases with a text that contains ``term``, also within words.

    The first search of a snapshot stores its index; later ones only read it.
    """
    s = _snap(spark, base)
    sources = _paths(s, "tasks", "call_logs", "cases")
    folder = recall(spark, "record_search", sources)
    if not folder:
        folder = run_path(spark, "record_search")
        rows = sum(t.count() for t in (s.tasks, s.call_logs, s.cases))
        parts = min(rows // search.ROWS_A_PART + 1, search.MOST_PARTS)
        places = search.searched_texts(s.tasks, s.call_logs, s.cases, parts)
        places.drop("text").distinct().repartitionByRange("part", "text_key").write.partitionBy("part").parquet(f"{folder}/places")
        texts = places.select("part", "text_key", "text").dropDuplicates(["part", "text_key"])
        texts.repartitionByRange("part", "text_key").write.partitionBy("part").parquet(f"{folder}/texts")
        # Few texts at a time are indexed, as a task sorts a row for nearly each of their characters. Each lot has a file of
        # its own: a text's key repeats within it, which Parquet's dictionary keeps as a few bits each time. Pages must be
        # longer than a lot has texts, or keys don't repeat there and the dictionary is given up.
        stored = spark.read.parquet(f"{folder}/texts")
        lots = stored.agg(F.greatest(F.count("*") / search.TEXTS_A_LOT, F.sum(F.length("text")) / search.CHARACTERS_A_LOT)).first()[0]
        grams = search.text_grams(stored.repartitionByRange(int(lots) + 1, "part", "text_key"))
        grams.sortWithinPartitions("part", "gram").write.partitionBy("part").options(**search.INDEX_PAGES).parquet(f"{folder}/grams")
        remember(spark, "record_search", sources, folder)
    grams, texts, places = (spark.read.parquet(f"{folder}/{name}") for name in ("grams", "texts", "places"))
    return search.record_search(grams, texts, places, term)


def reach_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Reach map against detail pages; every differing record is listed in a table of its own."""
    s = _snap(spark, base)
    tables = (s.accounts, s.contacts, s.opportunities, s.cases, s.tasks, s.assets)
    compared = store(reach.compared_records(reach.account_edges(*tables), reach.page_records(*tables)), "reach_compared")
    store(compared.where("in_map <> on_page"), "reach_differences")
    return reach.reach_consistency(compared)


# ---------------------------------------------------------------- activity rollups


def email_list_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sends, recipients, opens, clicks and bounces per marketing e-mail."""
    return activity.email_list_summary(_snap(spark, base).email_sends)


def approx_list_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct recipients per marketing e-mail."""
    return activity.approx_list_reach(_snap(spark, base).email_sends)


def campaign_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Recipients that any two marketing e-mails share, from stored summaries of each."""
    return activity.campaign_overlap(store(activity.recipient_summaries(_snap(spark, base).email_sends), "recipient_summaries"))


def call_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Calls, connected calls and talk time per agent."""
    return activity.call_outcome_summary(_snap(spark, base).call_logs)


def case_callback_sla(spark: SparkSession, base: str) -> DataFrame:
    """Callback counts and exact lower-median minutes to first callback per priority."""
    return activity.case_callback_sla(_snap(spark, base).cases)


def case_volume_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Cases per month and scan type with STAT and closed counts."""
    return activity.case_volume_by_month(_snap(spark, base).cases)


# ---------------------------------------------------------------- radar


def _radar(s: Snapshot) -> DataFrame:
    return radar.upgrade_radar(s.accounts, s.assets, s.opportunities, s.users, s.upgrade_deals)


def upgrade_radar(spark: SparkSession, base: str) -> DataFrame:
    """Live clinics running the legacy system family, with unit and deal facts."""
    return _radar(_snap(spark, base))


def upgrade_state(spark: SparkSession, base: str) -> DataFrame:
    """Whether each radar clinic is already upgraded, and why."""
    return radar.upgrade_state(_radar(_snap(spark, base)))


def install_age(spark: SparkSession, base: str, as_of: str = "2026-06-23") -> DataFrame:
    """Years since each radar clinic's legacy install."""
    return radar.install_age(_radar(_snap(spark, base)), as_of)


def radar_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts of the upgrade radar."""
    return radar.radar_kpis(_radar(_snap(spark, base)))


def radar_by_territory(spark: SparkSession, base: str) -> DataFrame:
    """Radar clinics, clinics needing upgrade and units per territory."""
    s = _snap(spark, base)
    return radar.radar_by_territory(_radar(s), s.accounts)


def upgrade_call_list(spark: SparkSession, base: str, as_of: str = "2026-06-23", states=None, owners=None,
                      partner_only: bool = True, hide_upgraded: bool = True) -> DataFrame:
    """Radar clinics to call about an upgrade, with filters."""
    s = _snap(spark, base)
    return radar.upgrade_call_list(_radar(s), s.accounts, as_of, states, owners, partner_only, hide_upgraded)


def deals_in_flight(spark: SparkSession, base: str, as_of: str = "2026-06-23") -> DataFrame:
    """Open external upgrade deals on radar clinics with warnings and stage rank."""
    s = _snap(spark, base)
    return radar.deals_in_flight(_radar(s), s.upgrade_deals, as_of).drop("open_deals")


def deal_hygiene(spark: SparkSession, base: str, as_of: str = "2026-06-23") -> DataFrame:
    """In-flight upgrade deals that are stale or duplicated."""
    s = _snap(spark, base)
    return radar.deal_hygiene(radar.deals_in_flight(_radar(s), s.upgrade_deals, as_of))


# ---------------------------------------------------------------- quality


def schema_contract(spark: SparkSession, base: str) -> DataFrame:
    """Expected and found columns of every export table."""
    return quality.schema_contract(spark, base)


def id_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """Non-null and dangling values of every record-id reference column."""
    s = _snap(spark, base)
    names = {t for ref in quality.ID_REFERENCES for t in (ref[0], ref[2])}
    return quality.id_reference_check({n: s.table(n) for n in names})


# ---------------------------------------------------------------- loads, exports, models


def snapshot_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed copies of all tables in a new run folder, and per-table load statistics."""
    return typed_copy.snapshot_load(spark, base, run_path(spark, "snapshot_load"))


def upgrade_call_list_export(spark: SparkSession, base: str) -> DataFrame:
    """The default upgrade call list written as CSV with a header into a new folder, read back."""
    rows = upgrade_call_list(spark, base)
    return csv_export.export_csv(rows, run_path(spark, "upgrade_call_list_export"))


def incremental_task_load(spark: SparkSession, base: str, slices: int = 10, stop_after: int | None = None) -> DataFrame:
    """Load tasks in ten slices into a target keyed by Id; a second call resumes (or finds all slices done)."""
    source = table_path(base, "tasks")
    target = state_path(spark, "incremental_task_load", source)
    rows = read_table(spark, base, "tasks")
    return incremental.load_in_slices(spark, rows, "Id", target, slices, stop_after).select(
        *SCHEMAS["tasks"].fieldNames()
    )


def win_probability(spark: SparkSession, base: str) -> DataFrame:
    """Win probability of open and held-out closed deals from a model trained on closed deals."""
    return scoring.win_probability(_snap(spark, base).opportunities)


# ---------------------------------------------------------------- optional objects (empty when the export lacks them)


def _record_edges(s: Snapshot) -> DataFrame:
    return records.record_edges(s.accounts, s.contacts, s.opportunities, s.cases, s.tasks, s.assets, s.contracts,
                                s.leads)


#: Objects that an export may keep together: their table, the column that tells them apart, and its value.
SHARED_TABLES = {
    "feed_posts": ("feed_posts", "Object", "Post"),
    "news_feed": ("feed_posts", "Object", "NewsItem"),
    "feed_tracked_change": ("feed_posts", "Object", "Change"),
    "feed_comments": ("feed_posts", "Object", "Comment"),
    "calendar_events": ("calendar_events", "Source", "Calendar"),
    "calendly_actions": ("calendar_events", "Source", "Booking"),
}
SHARED_NAMES = {"EventSubject": "Subject", "PublisherName": "Sales_Rep"}


def _object(s: Snapshot, name: str) -> DataFrame:
    """An optional object, from the table it shares with others or else from its own."""
    table, column, value = SHARED_TABLES[name]
    if not exists(s.spark, table_path(s.base, table)) or column not in (rows := _as_stored(s, table)).columns:
        return s.table(name)
    fields = [(f, f.name if f.name in rows.columns else SHARED_NAMES.get(f.name)) for f in declared_schema(name)]
    return rows.where(F.col(column) == value).select(
        *((F.col(source) if source else F.lit(None)).cast(f.dataType).alias(f.name) for f, source in fields))


def _visits(s: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Waypoints and their routes; an export may name the route on each waypoint and hold times as text."""
    if not exists(s.spark, table_path(s.base, "waypoints")) or "RouteName" not in (rows := _as_stored(s, "waypoints")).columns:
        return s.waypoints, s.maps_routes
    routes = rows.groupBy(F.col("RouteId").alias("Id")).agg(
        F.min("RouteName").alias("Name"), F.min("TravelDistance").alias("TravelDistance"))
    return rows.withColumns({c: text_to_timestamp(c) for c in ("ArrivalTime", "DepartureTime")}), routes


def account_notes(spark: SparkSession, base: str, author: str | None = None) -> DataFrame:
    """Live notes on each account, its live contacts or opportunities, with author."""
    s = _snap(spark, base)
    return records.account_notes(s.notes, s.users, _record_edges(s), author)


def notes_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Notes per account and author."""
    s = _snap(spark, base)
    return records.notes_by_author(s.notes, s.users, _record_edges(s))


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    """Latest 500 feed posts, tracked changes and comments per account."""
    s = _snap(spark, base)
    return records.activity_feed(_record_edges(s), _object(s, "feed_posts"), _object(s, "news_feed"),
                                 _object(s, "feed_tracked_change"), _object(s, "feed_comments"), s.users)


def account_files(spark: SparkSession, base: str) -> DataFrame:
    """Files on each account or its records, with parent label and storage path."""
    s = _snap(spark, base)
    return records.account_files(s.file_blobs, _record_edges(s))


def legacy_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Live legacy attachments on each account or its records."""
    s = _snap(spark, base)
    return records.legacy_attachments(s.attachments, _record_edges(s))


def account_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes on each account or its opportunities, with the creating user."""
    s = _snap(spark, base)
    return records.account_quotes(s.quotes, _record_edges(s), s.users)


def stage_history(spark: SparkSession, base: str) -> DataFrame:
    """Ordered stage, amount and close-date changes of each opportunity."""
    s = _snap(spark, base)
    return records.stage_history(s.opp_history, s.opportunities)


def serial_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Live extra serial numbers of each account."""
    s = _snap(spark, base)
    return records.serial_numbers(s.serial_numbers, s.accounts)


def group_memberships(spark: SparkSession, base: str) -> DataFrame:
    """Buying-group memberships of each account with the parent's name."""
    s = _snap(spark, base)
    return records.group_memberships(s.tvc_memberships, s.accounts)


def training_records(spark: SparkSession, base: str) -> DataFrame:
    """Training reached from each account directly, by opportunity or by live contact."""
    s = _snap(spark, base)
    return records.training_records(s.training_records, _record_edges(s), s.contacts, s.opportunities)


def contract_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Live contracts of each account with their milestones."""
    return records.contract_timeline(_snap(spark, base).contracts)


def web_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Live contacts with web tracking, per account."""
    s = _snap(spark, base)
    return records.web_behavior(s.contacts, s.web_tracking)


def campaign_touches(spark: SparkSession, base: str) -> DataFrame:
    """Campaign memberships reached by each account's live contacts or converted leads."""
    s = _snap(spark, base)
    return records.campaign_touches(s.campaign_members, s.campaigns, s.contacts, s.leads, _record_edges(s))


def touch_sms(spark: SparkSession, base: str) -> DataFrame:
    """SMS reaching each account as timeline touches."""
    s = _snap(spark, base)
    return records.touch_sms(s.accounts, s.contacts, s.opportunities, s.sms_logs)


def touch_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Demo bookings matched to each account's contacts by address."""
    s = _snap(spark, base)
    return records.touch_bookings(s.accounts, s.contacts, _object(s, "calendly_actions"))


def touch_events(spark: SparkSession, base: str) -> DataFrame:
    """Calendar events on each account, its deals and cases, with rep and marks."""
    s = _snap(spark, base)
    links = reach.parent_links(s.accounts, s.contacts, s.opportunities, s.cases)
    return records.touch_events(s.accounts, _object(s, "calendar_events"), s.users, links)


def touch_visits(spark: SparkSession, base: str) -> DataFrame:
    """Rep visits to each account with rep, route and times."""
    s = _snap(spark, base)
    waypoints, routes = _visits(s)
    return records.touch_visits(s.accounts, waypoints, s.users, routes)


__all__ = [
    name for name, value in list(globals().items())
    if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__
]
