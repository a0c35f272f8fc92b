"""Customer touches: tasks, dialer calls, marketing e-mails and cases tied to accounts.

Each source yields candidate rows keyed by (account_id, record_id) with a kind
and a time. The timeline ranks the union per account. Every "reaches the
account" rule is an equi-join against link tables (see ``reach``); there are no
OR conditions or substring predicates inside a join, so nothing is planned as
a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import (
    ascii_lower,
    direction_mark,
    join_non_empty,
    safe,
    text_flag,
    text_to_timestamp,
    utc_date,
    utc_day_end,
    utc_month,
    week_monday,
)
from crmscope.functions.kinds import with_task_kind
from crmscope.operators.reach import keep_known, known_accounts, parent_links

CANDIDATE_COLUMNS = ("account_id", "record_id", "kind", "touch_ts", "title")
ACCOUNT_ID_LENGTH = 18


def task_kinds(tasks: DataFrame) -> DataFrame:
    """Touch kind of every distinct task (rows sharing an Id are identical copies)."""
    return with_task_kind(tasks).select(F.col("Id").alias("task_id"), "kind").distinct()


def in_parts(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` dealt out by ``keys`` to as many tasks as the session names for a shuffle.

    Left to itself, Spark merges parts up to a compressed size. Record ids compress so well that
    the rows of one such part take ten times that in a task's memory when copies are removed.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def touch_tasks(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame,
                links: DataFrame | None = None, detail: bool = True, leads: DataFrame | None = None,
                task_relations: DataFrame | None = None) -> DataFrame:
    """Tasks reaching each account by AccountId, WhatId (account or its opportunity) or WhoId (live contact).

    Where an export carries them, two more paths count: WhoId naming a lead
    converted into the account (``leads``), and a task relation naming the
    account, one of its live contacts or opportunities (``task_relations``).
    The task's own columns are computed once per row before the id
    fan-out and carried through the join, so task copies and several paths
    to one account collapse in a single distinct. It runs only after the
    shuffle: before it, the part that joins a large account would hold all
    of that account's touches. With ``detail=False`` owner and subject are
    left empty, so jobs that only count or date touches shuffle narrow rows.
    """
    links = links if links is not None else parent_links(accounts, contacts, opportunities)
    keyed = links.select("account_id", F.col("record_type").alias("ref_type"), F.col("record_id").alias("ref_id"))
    if leads is not None:
        converted = leads.select(
            F.col("ConvertedAccountId").alias("account_id"), F.lit("lead").alias("ref_type"),
            F.col("Id").alias("ref_id"),
        ).where(F.col("ref_id").isNotNull())
        keyed = keyed.unionByName(keep_known(converted, known_accounts(accounts)))
    details = ["record_id", "kind", "touch_ts", "owner_id", "subject"]
    # (task column, type of record it may name); the lead path only where converted leads are given.
    ref_paths = [("AccountId", "account"), ("WhatId", "account"), ("WhatId", "opportunity"), ("WhoId", "contact")]
    if leads is not None:
        ref_paths.append(("WhoId", "lead"))
    per_task = with_task_kind(tasks).select(
        F.col("Id").alias("record_id"),
        "kind",
        text_to_timestamp("ActivityDate").alias("touch_ts"),
        (F.col("OwnerId") if detail else F.lit(None).cast("string")).alias("owner_id"),
        (F.col("Subject") if detail else F.lit(None).cast("string")).alias("subject"),
        F.array_distinct(F.array(*[F.struct(F.col(c).alias("ref_id"), F.lit(t).alias("ref_type")) for c, t in ref_paths])).alias("refs"),
    )
    # Per-task columns are computed above, once per task; the fan-out only copies them.
    rows = per_task.select(*details, F.explode("refs").alias("ref")).select(
        *details, "ref.ref_id", "ref.ref_type"
    ).where(F.col("ref_id").isNotNull())
    # Each record has few links, so these are hashed; a sort would hold all tasks of a large account in one task.
    hits = rows.join(keyed.hint("shuffle_hash"), ["ref_type", "ref_id"], "inner").select("account_id", *details)
    if task_relations is not None:
        related = task_relations.select(F.col("TaskId").alias("record_id"), F.col("RelationId").alias("ref_id")).join(
            links.select("account_id", F.col("record_id").alias("ref_id")), "ref_id"
        ).select("account_id", "record_id")
        hits = hits.unionByName(related.join(per_task.select(*details), "record_id").select("account_id", *details))
    # Copies of a task are identical rows, so a plain distinct (hash aggregate) leaves one per account.
    return in_parts(hits, "record_id").distinct()


def related_id_windows(calls: DataFrame, id_col: str, keep: list[str]) -> DataFrame:
    """Every 18-character window of the letter-and-digit runs in RelatedObjectIds, ASCII case folded, as ``key``.

    "Contains the account id as a substring" becomes an equality on these
    windows, which Spark plans as a hash join instead of a nested loop. Only
    runs of 18 or more letters and digits can hold an id, and the text holds a
    few ids, so there are few windows per call.
    """
    n = ACCOUNT_ID_LENGTH
    runs = calls.where(F.length("RelatedObjectIds") >= n).select(
        *keep, F.explode(F.regexp_extract_all(ascii_lower("RelatedObjectIds"), F.lit(f"([0-9a-z]{{{n},}})"), 1))
        .alias("_run")
    )
    return runs.select(
        *keep, "_run", F.explode(F.sequence(F.lit(1), F.length("_run") - F.lit(n - 1))).alias("_at")
    ).select(*keep, F.substring("_run", F.col("_at"), F.lit(n)).alias("key"))


def touch_calls(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, call_logs: DataFrame,
                links: DataFrame | None = None, detail: bool = True) -> DataFrame:
    """Dialer calls reaching each account by parent record, or by the account id inside the related-ids text.

    Both paths carry the call's display columns, so the union needs a single
    distinct to remove copies and double paths.
    """
    links = links if links is not None else parent_links(accounts, contacts, opportunities)
    calls = call_logs.select(
        F.col("Id").alias("call_id"),
        "ParentObjectId",
        "RelatedObjectIds",
        F.coalesce(F.col("ActivityDate"), F.col("CreatedDate")).alias("touch_ts"),
        F.when(F.col("ConnectedDuration") > 0, F.col("ConnectedDuration"))
        .when(F.col("CallDuration") > 0, F.col("CallDuration"))
        .alias("duration_s"),
        direction_mark("CallType").alias("direction"),
        (F.coalesce(F.col("AICallPurpose"), F.col("CallDisposition"), F.lit("Call")) if detail
         else F.lit(None).cast("string")).alias("title"),
    )
    detail_cols = ["call_id", "touch_ts", "duration_s", "direction", "title"]
    keyed = links.select("account_id", F.col("record_type").alias("ref_type"), F.col("record_id").alias("ref_id"))
    by_parent = (
        calls.where(F.col("ParentObjectId").isNotNull())
        .select(*detail_cols, F.col("ParentObjectId").alias("ref_id"),
                F.explode(F.array(F.lit("account"), F.lit("contact"), F.lit("opportunity"))).alias("ref_type"))
        .join(keyed.hint("shuffle_hash"), ["ref_type", "ref_id"], "inner")
        .select("account_id", *detail_cols)
    )
    acc_keys = known_accounts(accounts).where(F.length("account_id") == ACCOUNT_ID_LENGTH).select(
        "account_id", ascii_lower("account_id").alias("key")
    )
    by_text = (
        related_id_windows(calls, "call_id", detail_cols)
        .join(acc_keys, "key", "inner")
        .select("account_id", *detail_cols)
    )
    return by_parent.unionByName(by_text).distinct().select(
        "account_id", F.col("call_id").alias("record_id"), F.lit("Call").alias("kind"), "touch_ts",
        "duration_s", "direction", "title",
    )


def live_addresses(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """(account_id, address): the lower-cased e-mail addresses of each known account's live contacts, each pair once."""
    rows = contacts.where((F.col("IsDeleted") == 0) & (F.col("Email") != "")).select(
        F.col("AccountId").alias("account_id"), F.lower("Email").alias("address")).distinct()
    return keep_known(rows, known_accounts(accounts))


def email_paths(accounts: DataFrame, contacts: DataFrame, email_sends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How marketing e-mails reach accounts: (sends by address, sends by contact id), no account twice for one send.

    The first has each send once, for a join with ``live_addresses``. The second holds (account_id, ...)
    of those sends whose contact belongs to an account that their address does not reach. So an address
    that many accounts share costs nothing until its sends are joined to them.
    """
    sends = in_parts(email_sends, "Id").select(
        F.col("Id").alias("record_id"), F.lit("Email").alias("kind"), "RecipientId", F.lower(F.col("EmailAddress")).alias("address"),
        F.col("CreatedDate").alias("touch_ts"), F.col("ListEmailId").alias("list_email_id"),
        F.col("Result").alias("result"),
    ).distinct()
    people = keep_known(contacts.where(F.col("IsDeleted") == 0).select(
        F.col("AccountId").alias("account_id"), F.col("Id").alias("RecipientId")).distinct(), known_accounts(accounts))
    by_id = sends.join(people, "RecipientId").join(
        live_addresses(accounts, contacts).hint("shuffle_hash"), ["account_id", "address"], "left_anti")
    cols = ["record_id", "kind", "touch_ts", "list_email_id", "result"]
    return sends.where(F.col("address").isNotNull()).select("address", *cols), by_id.select("account_id", *cols)


def by_party(rows: DataFrame) -> DataFrame:
    """``rows`` whose first column, an account_id or an address, becomes ``party``: a text that tells these two apart."""
    key, *others = rows.columns
    return rows.select(F.concat(F.lit(f"{key} "), key).alias("party"), *others)


def parties(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """(account_id, party): whose touches count for each account, itself and each address of its live contacts."""
    own = known_accounts(accounts).select("account_id", F.col("account_id").alias("of"))
    return reduce(DataFrame.unionByName, [by_party(rows.select(key, F.col("account_id").alias("of"))) for key, rows in (
        ("account_id", own), ("address", live_addresses(accounts, contacts)))]).select(F.col("of").alias("account_id"), "party")


def by_day(rows: DataFrame, values: dict[str, Column] | None) -> DataFrame:
    """Touches summed up by day and kind for each value of their first column; without ``values``, as they are.

    Touches without a time belong to no day.
    """
    if values is None:
        return rows
    return rows.where(F.col("touch_ts").isNotNull()).groupBy(
        rows.columns[0], "kind", utc_date("touch_ts").alias("day")).agg(*(v.alias(n) for n, v in values.items()))


def totals(rows: DataFrame, until: str | None = None) -> DataFrame:
    """Touches by kind for each value of their first column: how many (n), the latest (last_touch), and later ones.

    With a day ``until``, last_touch is the latest up to its end, and ``later`` counts those after it.
    """
    past = F.lit(True) if until is None else F.col("touch_ts") < utc_day_end(until)
    return rows.groupBy(rows.columns[0], "kind").agg(
        F.count("*").alias("n"), F.max(F.when(past, F.col("touch_ts"))).alias("last_touch"), F.count_if(~past).alias("later"))


def touch_emails(accounts: DataFrame, contacts: DataFrame, email_sends: DataFrame, cap: int | None = 300,
                 daily: dict[str, Column] | None = None, summary: Callable[[DataFrame], DataFrame] | None = None,
                 apart: bool = False) -> DataFrame:
    """Marketing e-mails sent to an account's live contacts, by contact id or case-blind address; latest ``cap`` or all.

    The id match and the address match are two hash joins, never one OR join. An account's latest ``cap``
    sends are among the latest ``cap`` of each of its addresses, so an address is cut to these before it
    meets the accounts that share it. Both caps are top-k limits that Spark applies before the shuffle as well.
    Without a cap, ``daily`` gives these values of each day instead of single sends, one row per address and
    one for the contacts of an account; sums, counts and extremes over them are those over the sends.
    ``summary`` (such as ``totals``) likewise replaces the sends of each address and of each account's contacts;
    these hold an address's latest ``cap`` sends, and the reader applies the cap to the account. With ``apart``,
    these rows stay with their party (see ``parties``) and meet no account.
    """
    if daily is not None:
        summary = lambda rows: by_day(rows, daily)
    by_address, by_id = email_paths(accounts, contacts, email_sends)

    def latest(rows: DataFrame, key: str) -> DataFrame:
        if cap is None:
            return rows
        w = Window.partitionBy(key).orderBy(F.col("touch_ts").desc_nulls_last(), F.col("record_id").asc())
        return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap).drop("_rank")

    by_address = latest(by_address, "address")
    if summary is not None:
        by_address, by_id = summary(by_address), summary(by_id)
    if apart:
        return by_party(by_address).unionByName(by_party(by_id))
    # Addresses of contacts are far fewer than sends, so these are hashed and nothing is sorted for the join.
    reached = by_address.join(live_addresses(accounts, contacts).hint("shuffle_hash"), "address").select(*by_id.columns).unionByName(by_id)
    return latest(reached, "account_id") if summary is None else reached


def touch_cases(accounts: DataFrame, cases: DataFrame, redact: bool = False) -> DataFrame:
    """Cases of known accounts as touches: 'Case #n: subject', STAT flag, priority, urgency and a body.

    The body puts the area of concern, the description and the OPD notes
    together; ``meta`` lists scan type and patient. ``redact=True`` leaves the
    patient's name and age out of every column (cases carry animal and owner
    names).
    """
    ids = known_accounts(accounts).withColumnRenamed("account_id", "AccountId")
    concern = safe("Immediate_Area_of_Concern")
    notes = safe("Notes_on_OPD")
    body = F.trim(F.concat_ws(
        "\n\n",
        F.when(F.coalesce(concern, F.lit("")) != "", F.concat(F.lit("Area of concern: "), concern)),
        F.coalesce(safe("Description"), F.lit("")),
        F.when(F.coalesce(notes, F.lit("")) != "", F.concat(F.lit("OPD notes: "), notes)),
    ))
    patient = F.lit(None).cast("string") if redact else F.when(
        F.coalesce(safe("Patient_Name"), F.lit("")) != "",
        F.concat(F.col("Patient_Name"),
                 F.when(F.coalesce(safe("Patient_Age"), F.lit("")) != "",
                        F.concat(F.lit(" (age "), F.col("Patient_Age"), F.lit(")"))).otherwise(F.lit(""))),
    )
    return cases.join(ids, "AccountId", "left_semi").select(
        F.col("AccountId").alias("account_id"),
        F.col("Id").alias("record_id"),
        F.lit("Case").alias("kind"),
        F.col("CreatedDate").alias("touch_ts"),
        F.concat(F.lit("Case #"), F.col("CaseNumber"), F.lit(": "), F.coalesce(F.col("Subject"), F.lit(""))).alias(
            "title"
        ),
        text_flag("STAT").alias("stat"),
        F.col("Priority").alias("priority"),
        F.col("Level_of_Urgency").alias("urgency"),
        join_non_empty(" · ", safe("Status"), safe("Sonographer_Call_Back_Log_Priority"), safe("Type_of_Scan"),
                       patient).alias("meta"),
        body.alias("body"),
    )


def touch_candidates(
    accounts: DataFrame,
    contacts: DataFrame,
    opportunities: DataFrame,
    tasks: DataFrame,
    call_logs: DataFrame,
    email_sends: DataFrame,
    cases: DataFrame,
    email_cap: int = 300,
    extra: list[DataFrame] | None = None,
    leads: DataFrame | None = None,
    task_relations: DataFrame | None = None,
) -> DataFrame:
    """Union of the touch sources as (account_id, record_id, kind, touch_ts, title), each pair once.

    Tasks, dialer calls, marketing e-mails and cases always feed it; ``extra``
    adds further sources with the same columns (SMS, demo bookings, calendar
    events and rep visits where an export carries them). Jobs that only count
    or date touches use ``touch_totals``.
    """
    # One link table feeds every source, so Spark reads and broadcasts it once.
    links = parent_links(accounts, contacts, opportunities)
    parts = [
        touch_tasks(accounts, contacts, opportunities, tasks, links, leads=leads,
                    task_relations=task_relations).withColumn("title", F.col("subject")),
        touch_calls(accounts, contacts, opportunities, call_logs, links),
        touch_emails(accounts, contacts, email_sends, email_cap).withColumn(
            "title", F.concat_ws(" · ", F.col("list_email_id"), F.col("result"))
        ),
        touch_cases(accounts, cases),
    ]
    parts.extend(extra or [])
    # Each source is distinct per (account_id, record_id) and record ids of different objects never
    # coincide (the first three characters name the object type), so the union needs no further distinct.
    return reduce(DataFrame.unionByName, [p.select(*CANDIDATE_COLUMNS) for p in parts])


def touch_totals(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame, call_logs: DataFrame,
                 email_sends: DataFrame, cases: DataFrame, email_cap: int = 300, until: str | None = None,
                 leads: DataFrame | None = None, task_relations: DataFrame | None = None) -> DataFrame:
    """What ``touch_candidates`` adds up to: (account_id, kind, n, last_touch), one row per account and kind.

    last_touch is the latest up to the end of the day ``until``, if given. E-mails are summed up for each address
    before they meet the accounts that share it. Of an account's latest ``email_cap`` e-mails none is from before
    that moment when as many came after it.
    """
    links = parent_links(accounts, contacts, opportunities)
    parts = [
        touch_tasks(accounts, contacts, opportunities, tasks, links, False, leads, task_relations),
        touch_calls(accounts, contacts, opportunities, call_logs, links, False),
        touch_cases(accounts, cases),
    ]
    rows = reduce(DataFrame.unionByName, [p.select("account_id", "record_id", "kind", "touch_ts") for p in parts])
    emails = touch_emails(accounts, contacts, email_sends, email_cap, summary=lambda sends: totals(sends, until)).groupBy(
        "account_id", "kind").agg(F.least(F.sum("n"), F.lit(email_cap)).alias("n"),
                                  F.when(F.sum("later") < email_cap, F.max("last_touch")).alias("last_touch"))
    return totals(rows, until).drop("later").unionByName(emails).groupBy("account_id", "kind").agg(
        F.sum("n").alias("n"), F.max("last_touch").alias("last_touch"))


def touch_counts(summed: DataFrame) -> DataFrame:
    """Touches per account and kind before the timeline cap, from ``touch_totals``."""
    return summed.select("account_id", "kind", "n")


def touch_timeline(candidates: DataFrame, cap: int = 300, kinds: list[str] | None = None,
                   hide_empty: bool = False) -> DataFrame:
    """One ranked timeline per account: newest first (unknown times last), ties by record id, ``cap`` rows.

    ``kinds`` keeps only the listed kinds and ``hide_empty`` drops rows without
    a title. The per-account limit is planned as a group limit on each map
    partition before the shuffle, so even an account holding a large share
    of all touches sends at most ``cap`` rows per partition to its ranking task.
    """
    rows = candidates
    if kinds is not None:
        rows = rows.where(F.col("kind").isin(*kinds))
    if hide_empty:
        rows = rows.where(F.coalesce(F.trim(F.col("title")) != "", F.lit(False)))
    w = Window.partitionBy("account_id").orderBy(F.col("touch_ts").desc_nulls_last(), F.col("record_id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap).select(
        "account_id", "rank", "record_id", "kind", "touch_ts", utc_date("touch_ts").alias("touch_date"),
        "title",
    )


def account_touch_recency(accounts: DataFrame, summed: DataFrame, as_of: str = "2026-03-25") -> DataFrame:
    """Last touch of every live account on or before ``as_of``, days since, and a neglect band.

    ``summed`` is as from ``touch_totals`` until ``as_of``.
    """
    last = summed.groupBy("account_id").agg(F.max("last_touch").alias("last_touch"))
    live = accounts.where(F.col("IsDeleted") == 0).select(F.col("Id").alias("account_id"))
    days = F.datediff(F.lit(as_of).cast("date"), utc_date("last_touch"))
    return live.join(last, "account_id", "left").select(
        "account_id",
        "last_touch",
        days.alias("days_since"),
        F.when(F.col("last_touch").isNull(), F.lit("never"))
        .when(days > 180, F.lit("stale"))
        .otherwise(F.lit("recent"))
        .alias("band"),
    )


def call_related_ids(call_logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Record ids inside each call's related-ids text, with the account they name (15 or 18 characters)."""
    tokens = (
        call_logs.select(
            F.col("Id").alias("call_id"),
            F.explode(F.regexp_extract_all(F.col("RelatedObjectIds"), F.lit("([A-Za-z0-9]+)"), 1)).alias("related_id"),
        )
        .where(F.length("related_id").isin(15, 18))
        .distinct()
    )
    ids = known_accounts(accounts)
    full = ids.select(F.col("account_id").alias("_full"), F.col("account_id").alias("_acc18"))
    short = ids.groupBy(F.substring("account_id", 1, 15).alias("_short")).agg(F.min("account_id").alias("_acc15"))
    rows = (
        tokens.join(full, tokens["related_id"] == full["_full"], "left")
        .join(short, tokens["related_id"] == short["_short"], "left")
    )
    return rows.select(
        "call_id",
        "related_id",
        F.length("related_id").alias("id_length"),
        F.substring("related_id", 1, 3).alias("object_prefix"),
        F.when(F.length("related_id") == 18, F.col("_acc18")).otherwise(F.col("_acc15")).alias("account_id"),
    )


def rep_activity_weekly(tasks: DataFrame) -> DataFrame:
    """Distinct tasks per owner, week (Monday start, UTC) and touch kind."""
    rows = with_task_kind(tasks).select(
        F.col("Id"), F.col("OwnerId").alias("owner_id"), week_monday(utc_date("CreatedDate")).alias("week_start"),
        "kind",
    )
    return rows.groupBy("owner_id", "week_start", "kind").agg(F.countDistinct("Id").alias("tasks"))


def touch_kind_by_month(tasks: DataFrame) -> DataFrame:
    """Distinct tasks per UTC month and touch kind, with the kind's share of the month."""
    rows = with_task_kind(tasks).select("Id", utc_month("CreatedDate").alias("month"), "kind").distinct()
    per_kind = rows.groupBy("month", "kind").agg(F.count(F.lit(1)).alias("tasks"))
    per_month = per_kind.groupBy("month").agg(F.sum("tasks").alias("_month_tasks"))
    return per_kind.join(per_month, "month").select(
        "month", "kind", "tasks", (F.col("tasks") / F.col("_month_tasks")).alias("share")
    )


def owner_handover(accounts: DataFrame, users: DataFrame, contacts: DataFrame, opportunities: DataFrame,
                   tasks: DataFrame) -> DataFrame:
    """Live accounts without an active owner, each with the active rep who logged most tasks on it.

    Ties go to the rep with the latest task, then to the least id. Only tasks of these accounts are looked at.
    """
    active = users.where(F.col("IsActive") == 1).select(F.col("Id").alias("owner_id"))
    left = accounts.where(F.col("IsDeleted") == 0).join(active.withColumnRenamed("owner_id", "OwnerId"), "OwnerId", "left_anti")
    known = touch_tasks(left, contacts, opportunities, tasks).join(active, "owner_id").groupBy("account_id", "owner_id").agg(
        F.count("*").alias("tasks"), F.max("touch_ts").alias("latest"))
    # Smallest first: most tasks, latest touch (none is earliest), least id.
    order = F.struct((-F.col("tasks")).alias("fewer"), F.col("latest").isNull().alias("unknown"),
                     (-F.unix_micros("latest")).alias("age"), "owner_id", "tasks")
    best = known.groupBy("account_id").agg(F.min(order).alias("best"))
    open_deals = opportunities.where(F.col("IsClosed") == 0).groupBy(F.col("AccountId").alias("account_id")).agg(
        F.count("*").alias("open_deals"))
    return left.select(F.col("Id").alias("account_id"), F.col("OwnerId").alias("old_owner_id")).join(
        best, "account_id", "left").join(open_deals, "account_id", "left").select(
        "account_id", "old_owner_id", F.col("best.owner_id").alias("new_owner_id"),
        F.coalesce("best.tasks", F.lit(0)).alias("tasks"), F.coalesce("open_deals", F.lit(0)).alias("open_deals"))


def rep_coverage(accounts: DataFrame, recency: DataFrame, users: DataFrame, window_days: int = 90) -> DataFrame:
    """Per account owner: live accounts owned, touched within ``window_days`` of the as-of day, never touched.

    ``recency`` is the output of ``account_touch_recency`` (one row per live
    account). A sales manager reads it as "how much of each rep's book was
    worked lately"; owners without a user row keep their id with no name.
    """
    owned = accounts.where(F.col("IsDeleted") == 0).select(F.col("Id").alias("account_id"),
                                                          F.col("OwnerId").alias("owner_id"))
    rows = owned.join(recency.select("account_id", "days_since"), "account_id", "left")
    per_owner = rows.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("days_since") <= window_days).cast("bigint").alias("touched_recently"),
        F.count_if(F.col("days_since").isNull()).cast("bigint").alias("never_touched"),
    )
    names = users.select(F.col("Id").alias("owner_id"), F.col("Name").alias("owner_name"))
    return per_owner.join(names, "owner_id", "left").select(
        "owner_id", "owner_name", "accounts", "touched_recently", "never_touched",
        (F.col("touched_recently") / F.col("accounts")).alias("coverage"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

_KIND_SQL = """CASE
  WHEN lower(Type) = 'call' OR CallDurationInSeconds > 0 OR coalesce(CallType, '') <> ''
    OR coalesce(Dialpad_Call_Recording_URL, '') <> ''
    OR starts_with(s, 'call') OR starts_with(s, 'phone') OR starts_with(s, 'vm ') OR starts_with(s, 'voicemail')
    OR starts_with(s, 'returning vm') OR starts_with(s, 'left vm') OR starts_with(s, 'missed call')
    OR starts_with(s, 'outbound') OR starts_with(s, 'inbound') OR contains(s, 'dialpad') THEN 'Call'
  WHEN lower(Type) = 'email' OR starts_with(s, 'email') OR starts_with(s, 're:') OR starts_with(s, 'fw:')
    OR starts_with(s, 'fwd:') OR starts_with(s, 'sent email') OR starts_with(s, 're ') OR starts_with(s, 'fw ')
    OR starts_with(s, 'fwd ') OR starts_with(s, 'e-mail') THEN 'Email'
  WHEN starts_with(s, 'sms') OR starts_with(s, 'text:') OR starts_with(s, 'text message') OR starts_with(s, 'txt')
    THEN 'SMS'
  WHEN starts_with(s, 'visit') OR starts_with(s, 'in-person') OR starts_with(s, 'stopped by')
    OR starts_with(s, 'drop in') OR starts_with(s, 'drop-in') OR starts_with(s, 'drop off')
    OR starts_with(s, 'drop-off') OR starts_with(s, 'dropped off') THEN 'Visit'
  WHEN contains(s, 'demo') OR contains(s, 'training') THEN 'Demo'
  WHEN contains(s, 'meet') THEN 'Event'
  ELSE 'Activity' END"""

TASK_KINDS_CTE = f"""task_kinds AS (
  SELECT DISTINCT Id AS task_id, {_KIND_SQL} AS kind,
    CreatedDate, OwnerId, Subject, ActivityDate, AccountId, WhatId, WhoId
  FROM (SELECT *, ltrim(lower(Subject)) AS s FROM tasks)
)"""

TASK_KIND_SQL = f"""WITH {TASK_KINDS_CTE}
SELECT DISTINCT task_id, kind FROM task_kinds"""

_TS19 = "substr(ActivityDate, 1, 19)"
_TS10 = "substr(ActivityDate, 1, 10)"

TOUCH_CANDIDATES_CTE = f"""acc AS (SELECT DISTINCT Id FROM accounts WHERE Id IS NOT NULL),
links AS (
  SELECT Id AS account_id, 'account' AS ref_type, Id AS ref_id FROM acc
  UNION ALL SELECT c.AccountId, 'contact', c.Id FROM contacts c JOIN acc ON c.AccountId = acc.Id WHERE c.IsDeleted = 0
  UNION ALL SELECT o.AccountId, 'opportunity', o.Id FROM opportunities o JOIN acc ON o.AccountId = acc.Id
),
{TASK_KINDS_CTE},
tt AS (
  SELECT DISTINCT l.account_id, t.task_id AS record_id, t.kind,
    coalesce(
      CASE WHEN regexp_matches({_TS19}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
           THEN try_cast(replace({_TS19}, 'T', ' ') AS TIMESTAMP) END,
      CASE WHEN regexp_matches({_TS10}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN CAST(try_cast({_TS10} AS DATE) AS TIMESTAMP) END) AS touch_ts,
    t.OwnerId AS owner_id, t.Subject AS subject
  FROM task_kinds t JOIN links l
    ON (l.ref_type = 'account' AND (t.AccountId = l.ref_id OR t.WhatId = l.ref_id))
    OR (l.ref_type = 'opportunity' AND t.WhatId = l.ref_id)
    OR (l.ref_type = 'contact' AND t.WhoId = l.ref_id)
),
call_pairs AS (
  SELECT l.account_id, c.Id AS record_id FROM call_logs c JOIN links l ON c.ParentObjectId = l.ref_id
  UNION
  SELECT acc.Id, c.Id FROM call_logs c JOIN acc
    ON length(acc.Id) = 18 AND contains(
      translate(c.RelatedObjectIds, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      translate(acc.Id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
),
tc AS (
  SELECT DISTINCT p.account_id, p.record_id, 'Call' AS kind,
    timezone('UTC', coalesce(c.ActivityDate, c.CreatedDate)) AS touch_ts,
    CASE WHEN c.ConnectedDuration > 0 THEN c.ConnectedDuration WHEN c.CallDuration > 0 THEN c.CallDuration END
      AS duration_s,
    CASE WHEN lower(c.CallType) = 'outbound' THEN '→' WHEN lower(c.CallType) = 'inbound' THEN '←' ELSE '·' END
      AS direction,
    coalesce(c.AICallPurpose, c.CallDisposition, 'Call') AS title
  FROM call_pairs p JOIN call_logs c ON c.Id = p.record_id
),
people AS (
  SELECT c.Id, c.AccountId, c.Email FROM contacts c JOIN acc ON c.AccountId = acc.Id WHERE c.IsDeleted = 0
),
email_pairs AS (
  SELECT p.AccountId AS account_id, e.Id AS record_id FROM email_sends e JOIN people p ON e.RecipientId = p.Id
  UNION
  SELECT p.AccountId, e.Id FROM email_sends e JOIN people p ON lower(e.EmailAddress) = lower(p.Email)
  WHERE p.Email IS NOT NULL AND p.Email <> ''
),
email_rows AS (
  SELECT DISTINCT ep.account_id, ep.record_id, 'Email' AS kind, timezone('UTC', e.CreatedDate) AS touch_ts,
    e.ListEmailId AS list_email_id, e.Result AS result
  FROM email_pairs ep JOIN email_sends e ON e.Id = ep.record_id
),
te AS (
  SELECT account_id, record_id, kind, touch_ts, list_email_id, result FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY touch_ts DESC NULLS LAST, record_id) AS rn
    FROM email_rows) WHERE rn <= 300
),
tcs AS (
  SELECT x.AccountId AS account_id, x.Id AS record_id, 'Case' AS kind, timezone('UTC', x.CreatedDate) AS touch_ts,
    'Case #' || x.CaseNumber || ': ' || coalesce(x.Subject, '') AS title,
    coalesce(lower(trim(x.STAT)) NOT IN ('', '0', 'false', 'no', 'n', 'f', 'none', 'nan', 'nat', 'null'), false)
      AS stat,
    x.Priority AS priority, x.Level_of_Urgency AS urgency
  FROM cases x JOIN acc ON x.AccountId = acc.Id
),
candidates AS (
  SELECT account_id, record_id, kind, touch_ts, subject AS title FROM tt
  UNION ALL SELECT account_id, record_id, kind, touch_ts, title FROM tc
  UNION ALL SELECT account_id, record_id, kind, touch_ts, concat_ws(' · ', list_email_id, result) FROM te
  UNION ALL SELECT account_id, record_id, kind, touch_ts, title FROM tcs
)"""

TOUCH_TASKS_SQL = f"""WITH {TOUCH_CANDIDATES_CTE}
SELECT account_id, record_id, kind, touch_ts, owner_id, subject FROM tt"""

TOUCH_CALLS_SQL = f"""WITH {TOUCH_CANDIDATES_CTE}
SELECT account_id, record_id, kind, touch_ts, duration_s, direction FROM tc"""

TOUCH_EMAILS_SQL = f"""WITH {TOUCH_CANDIDATES_CTE}
SELECT account_id, record_id, kind, touch_ts, list_email_id, result FROM te"""

TOUCH_CASES_SQL = f"""WITH {TOUCH_CANDIDATES_CTE}
SELECT account_id, record_id, kind, touch_ts, title, stat, priority, urgency FROM tcs"""

TOUCH_COUNTS_SQL = f"""WITH {TOUCH_CANDIDATES_CTE}
SELECT account_id, kind, count(DISTINCT record_id) AS n FROM candidates GROUP BY account_id, kind"""

TOUCH_TIMELINE_SQL = f"""WITH {TOUCH_CANDIDATES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY touch_ts DESC NULLS LAST, record_id) AS rnk
  FROM candidates
)
SELECT account_id, CAST(rnk AS INTEGER) AS rank, record_id, kind, touch_ts, CAST(touch_ts AS DATE) AS touch_date,
  title
FROM ranked WHERE rnk <= 300"""

ACCOUNT_TOUCH_RECENCY_SQL = f"""WITH {TOUCH_CANDIDATES_CTE},
last AS (
  SELECT account_id, max(touch_ts) AS last_touch FROM candidates
  WHERE touch_ts < TIMESTAMP '2026-03-26 00:00:00' GROUP BY account_id
)
SELECT a.Id AS account_id, l.last_touch,
  CAST(datediff('day', CAST(l.last_touch AS DATE), DATE '2026-03-25') AS INTEGER) AS days_since,
  CASE WHEN l.last_touch IS NULL THEN 'never'
       WHEN datediff('day', CAST(l.last_touch AS DATE), DATE '2026-03-25') > 180 THEN 'stale'
       ELSE 'recent' END AS band
FROM accounts a LEFT JOIN last l ON l.account_id = a.Id
WHERE a.IsDeleted = 0"""

CALL_RELATED_IDS_SQL = """WITH tokens AS (
  SELECT DISTINCT Id AS call_id, unnest(regexp_extract_all(RelatedObjectIds, '[A-Za-z0-9]+')) AS related_id
  FROM call_logs WHERE RelatedObjectIds IS NOT NULL
),
ids AS (SELECT DISTINCT Id FROM accounts WHERE Id IS NOT NULL),
short AS (SELECT substr(Id, 1, 15) AS s, min(Id) AS acc FROM ids GROUP BY 1)
SELECT t.call_id, t.related_id, CAST(length(t.related_id) AS INTEGER) AS id_length,
  substr(t.related_id, 1, 3) AS object_prefix,
  CASE WHEN length(t.related_id) = 18 THEN (SELECT Id FROM ids WHERE ids.Id = t.related_id)
       ELSE (SELECT acc FROM short WHERE short.s = t.related_id) END AS account_id
FROM tokens t WHERE length(t.related_id) IN (15, 18)"""

REP_ACTIVITY_WEEKLY_SQL = f"""WITH {TASK_KINDS_CTE}
SELECT OwnerId AS owner_id,
  CAST(date_trunc('week', CAST(timezone('UTC', CreatedDate) AS DATE)) AS DATE) AS week_start,
  kind, count(DISTINCT task_id) AS tasks
FROM task_kinds GROUP BY ALL"""

TOUCH_KIND_BY_MONTH_SQL = f"""WITH {TASK_KINDS_CTE},
u AS (SELECT DISTINCT task_id, kind, CAST(date_trunc('month', timezone('UTC', CreatedDate)) AS DATE) AS month
      FROM task_kinds),
k AS (SELECT month, kind, count(*) AS tasks FROM u GROUP BY ALL)
SELECT month, kind, tasks, tasks / sum(tasks) OVER (PARTITION BY month) AS share FROM k"""

REP_COVERAGE_SQL = f"""WITH recency AS ({ACCOUNT_TOUCH_RECENCY_SQL}),
per_owner AS (
  SELECT a.OwnerId AS owner_id, count(*) AS accounts,
    count(*) FILTER (WHERE r.days_since <= 90) AS touched_recently,
    count(*) FILTER (WHERE r.days_since IS NULL) AS never_touched
  FROM accounts a LEFT JOIN recency r ON r.account_id = a.Id
  WHERE a.IsDeleted = 0 GROUP BY 1
)
SELECT p.owner_id, u.Name AS owner_name, p.accounts, p.touched_recently, p.never_touched,
  p.touched_recently / p.accounts AS coverage
FROM per_owner p LEFT JOIN users u ON u.Id = p.owner_id"""

OWNER_HANDOVER_SQL = f"""WITH {TOUCH_CANDIDATES_CTE},
active AS (SELECT Id FROM users WHERE IsActive = 1),
known AS (
  SELECT account_id, owner_id, count(*) AS tasks, max(touch_ts) AS latest FROM tt JOIN active ON owner_id = Id GROUP BY account_id, owner_id
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, max(touch_ts) DESC NULLS LAST, owner_id) = 1
)
SELECT a.Id AS account_id, a.OwnerId AS old_owner_id, k.owner_id AS new_owner_id, coalesce(k.tasks, 0) AS tasks,
  (SELECT count(*) FROM opportunities o WHERE o.AccountId = a.Id AND o.IsClosed = 0) AS open_deals
FROM accounts a LEFT JOIN known k ON k.account_id = a.Id
WHERE a.IsDeleted = 0 AND (a.OwnerId IS NULL OR a.OwnerId NOT IN (SELECT Id FROM active))"""
