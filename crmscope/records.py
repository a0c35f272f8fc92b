"""Account detail views over optional CRM objects: notes, feed, files, attachments, quotes and more.

Every view answers for all accounts at once. A record reaches an account
through the reach map (``reach.record_edges``): the account itself, its live
contacts, opportunities, cases, tasks (by AccountId or WhatId), live assets,
live contracts and converted leads. Each view picks the record types its
screen uses and joins on the parent id, so an OR of sub-queries becomes one
equi-join; copies and double paths collapse in a distinct on
(account, record). Capped lists (the feed) carry a ``rank`` computed with a
per-partition group limit; uncapped lists are returned unranked, because
numbering every row of one very large account would gather that account in a
single task. ``DISPLAY_ORDER`` gives the order a screen shows one account's
rows in: most views come sorted that way, and ``for_account`` applies it after
the account filter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import (
    ascii_lower,
    cut,
    direction_mark,
    is_one,
    is_real,
    iso_date,
    join_non_empty,
    looks_like_id,
    non_blank,
    real,
    safe,
    strip_breaks,
    text_flag,
    text_to_timestamp,
    utc_text,
)
from crmscope.operators.reach import account_edges, known_accounts, parent_links
from crmscope.operators.touches import ACCOUNT_ID_LENGTH, related_id_windows

# Object names of record-id prefixes, for labelling what a file hangs off.
OBJECT_LABELS = (
    ("001", "Account"), ("003", "Contact"), ("006", "Opportunity"), ("00T", "Task"), ("002", "Note"),
    ("500", "Case"), ("800", "Contract"), ("02i", "Asset"),
)
# Storage folders of file binaries: buckets named with the dated prefix belong to the later release family.
DATED_BUCKET_PREFIX = "2026-06-22-"

# Order in which a screen lists one account's rows of each uncapped view: (expression, direction);
# descending keys put unknown values last.
DISPLAY_ORDER = {
    "account_notes": (("created", "desc"), ("note_id", "asc")),
    "account_files": (("inline", "desc"), ("lower(title)", "asc"), ("file_id", "asc")),
    "legacy_attachments": (("created", "desc"), ("attachment_id", "asc")),
    "serial_numbers": (("recorded", "desc"), ("serial_id", "asc")),
    "group_memberships": (("created", "desc"), ("membership_id", "asc")),
    "contract_timeline": (("order_key", "desc"), ("contract_id", "asc")),
    "web_behavior": (("visits", "desc"), ("contact_id", "asc")),
    "account_quotes": (("created", "desc"), ("quote_id", "asc")),
    "training_records": (("scheduled", "desc"), ("created", "desc"), ("training_id", "asc")),
    "campaign_touches": (("start_date", "desc"), ("created", "desc"), ("member_id", "asc")),
}


def in_display_order(view: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Sort a view's rows by account, then as DISPLAY_ORDER says; the range sort spreads a large account over tasks."""
    @wraps(view)
    def ordered(*args, **kwargs) -> DataFrame:
        keys = [F.expr(e).desc_nulls_last() if d == "desc" else F.expr(e).asc() for e, d in DISPLAY_ORDER[view.__name__]]
        return view(*args, **kwargs).orderBy("account_id", *keys)

    return ordered


def record_edges(
    accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, cases: DataFrame, tasks: DataFrame,
    assets: DataFrame, contracts: DataFrame, leads: DataFrame,
) -> DataFrame:
    """The reach map extended with live contracts and leads converted into an account."""
    ids = known_accounts(accounts)
    live_contracts = contracts.where(F.col("IsDeleted") == 0).select(
        F.col("AccountId").alias("account_id"), F.lit("contract").alias("record_type"), F.col("Id").alias("record_id")
    )
    converted = leads.select(
        F.col("ConvertedAccountId").alias("account_id"), F.lit("lead").alias("record_type"),
        F.col("Id").alias("record_id"),
    )
    extra = live_contracts.unionByName(converted).where(F.col("record_id").isNotNull()).join(
        ids, "account_id", "left_semi"
    )
    return account_edges(accounts, contacts, opportunities, cases, tasks, assets).unionByName(extra).distinct()


def for_account(view: DataFrame, name: str, account_id: str) -> DataFrame:
    """One account's rows of an uncapped view, in the order its screen lists them."""
    keys = [F.expr(e).desc_nulls_last() if d == "desc" else F.expr(e).asc() for e, d in DISPLAY_ORDER[name]]
    return view.where(F.col("account_id") == account_id).orderBy(*keys)


def _reach(edges: DataFrame, types: tuple[str, ...], key: str) -> DataFrame:
    return edges.where(F.col("record_type").isin(*types)).select("account_id", F.col("record_id").alias(key))


def _ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy("account_id").orderBy(*order)))


# ---------------------------------------------------------------- notes


def _account_notes_rows(notes: DataFrame, users: DataFrame, edges: DataFrame) -> DataFrame:
    live = notes.where(F.col("IsDeleted") == 0)
    hits = live.join(_reach(edges, ("account", "contact", "opportunity"), "ParentId"), "ParentId")
    authors = users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("_author"))
    return hits.join(authors, "OwnerId", "left").select(
        "account_id",
        F.col("Id").alias("note_id"),
        F.col("ParentId").alias("parent_id"),
        F.col("CreatedDate").alias("created"),
        F.col("Title").alias("title"),
        strip_breaks("Body").alias("body"),
        F.coalesce(F.col("_author"), F.lit("(unknown)")).alias("author"),
    ).distinct()


def account_notes(notes: DataFrame, users: DataFrame, edges: DataFrame, author: str | None = None) -> DataFrame:
    """Live notes on an account, its live contacts or opportunities, with author; breaks restored.

    ``author`` keeps one author's notes; '(unknown)' selects notes without a
    known author, because the same label is used for display and filter.
    """
    rows = _account_notes_rows(notes, users, edges)
    if author is not None:
        rows = rows.where(F.col("author") == author)
    return rows


def notes_by_author(notes: DataFrame, users: DataFrame, edges: DataFrame) -> DataFrame:
    """Notes per account and author (unknown author as its own group), largest count ranked first."""
    counts = _account_notes_rows(notes, users, edges).groupBy("account_id", "author").agg(
        F.count(F.lit(1)).alias("notes")
    )
    return _ranked(counts, [F.col("notes").desc(), F.col("author")])


# ---------------------------------------------------------------- feed


FEED_TYPES = ("account", "contact", "opportunity", "lead", "case", "task", "asset", "contract")


def activity_feed(
    edges: DataFrame, feed_posts: DataFrame, news_feed: DataFrame, tracked_changes: DataFrame,
    feed_comments: DataFrame, users: DataFrame, cap: int = 500,
) -> DataFrame:
    """Posts, tracked field changes and comments on an account and its records; latest ``cap`` per account.

    Comments hang off feed items (posts and news items), not off records, so
    they reach an account through the set of its feed items. Tracked changes
    whose old or new value is itself a record id are dropped: the export keeps
    each reference change twice, once as id and once as name.
    """
    clinic = _reach(edges, FEED_TYPES, "ParentId")
    names = users.select(F.col("Id").alias("_uid"), F.col("Name").alias("author"))
    posts = feed_posts.where(F.col("IsDeleted") == 0).join(clinic, "ParentId")
    items = news_feed.join(clinic, "ParentId")
    post_rows = posts.select(
        "account_id", F.lit("Post").alias("kind"), F.col("Id").alias("feed_id"), F.col("Title").alias("subject"),
        F.col("Body").alias("body"), F.col("CreatedDate").alias("created"), F.col("InsertedById").alias("_uid"),
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.lit(None).cast("string").alias("_change"),
    )
    changes = tracked_changes.where(
        F.col("FieldName").isNotNull() & ~looks_like_id("OldValue") & ~looks_like_id("NewValue")
    ).select(F.col("Id").alias("_change"), F.col("FeedItemId").alias("_item"), "FieldName", "OldValue", "NewValue")
    change_rows = items.where(F.col("Type") == "TrackedChange").join(
        changes, F.col("Id") == F.col("_item")
    ).select(
        "account_id", F.lit("Tracked change").alias("kind"), F.col("Id").alias("feed_id"),
        F.col("Title").alias("subject"), F.col("Body").alias("body"), F.col("CreatedDate").alias("created"),
        F.col("InsertedById").alias("_uid"), F.col("FieldName").alias("field"), F.col("OldValue").alias("old_value"),
        F.col("NewValue").alias("new_value"), "_change",
    )
    feed_items = posts.select("account_id", F.col("Id").alias("_item")).unionByName(
        items.select("account_id", F.col("Id").alias("_item"))
    ).distinct()
    comment_rows = feed_comments.where(F.col("IsDeleted") == 0).join(
        feed_items, F.col("ParentId") == F.col("_item")
    ).select(
        "account_id", F.lit("Comment").alias("kind"), F.col("Id").alias("feed_id"), F.lit("(reply)").alias("subject"),
        F.col("CommentBody").alias("body"), F.col("CreatedDate").alias("created"), F.col("InsertedById").alias("_uid"),
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.lit(None).cast("string").alias("_change"),
    )
    # Repeated rows count once; two changes of one item stay two, even from and to the same values.
    rows = post_rows.unionByName(change_rows).unionByName(comment_rows).distinct().drop("_change")
    ranked = _ranked(rows, [F.col("created").desc_nulls_last(), F.col("feed_id"), F.col("kind"),
                            F.col("field").asc_nulls_first()])
    return ranked.where(F.col("rank") <= cap).join(names, "_uid", "left").drop("_uid")


# ---------------------------------------------------------------- files and attachments


def object_label(prefix: Column) -> Column:
    expr = prefix
    for code, label in reversed(OBJECT_LABELS):
        expr = F.when(prefix == code, F.lit(label)).otherwise(expr)
    return expr


def file_path(bucket: Column, file_id: Column, ext: Column, early_base: str, late_base: str) -> Column:
    """Storage path of a file binary: later-release buckets carry the dated prefix and end in their letter."""
    b = F.coalesce(bucket, F.lit("a"))
    folder = F.when(b.startswith(DATED_BUCKET_PREFIX), F.concat(F.lit(late_base), F.substring(b, -1, 1))).otherwise(
        F.concat(F.lit(early_base), b)
    )
    return F.concat(folder, F.lit("/"), file_id, F.lit("."), ext)


FILE_TYPES = ("account", "contact", "opportunity", "task", "case", "contract", "asset")


@in_display_order
def account_files(file_blobs: DataFrame, edges: DataFrame, early_base: str = "files-2026-03-25-",
                  late_base: str = "files-2026-06-22-") -> DataFrame:
    """Files attached to an account or its records: inline first, then by title (case-blind)."""
    hits = file_blobs.join(_reach(edges, FILE_TYPES, "parent_id"), "parent_id")
    ext = F.coalesce(F.when(non_blank("extension"), F.col("extension")), F.lit("bin"))
    rows = hits.select(
        "account_id",
        F.col("content_version_id").alias("file_id"),
        "parent_id",
        object_label(F.coalesce(F.col("parent_type"), F.substring("parent_id", 1, 3))).alias("parent_label"),
        F.coalesce(F.col("title"), F.lit("(untitled)")).alias("title"),
        ext.alias("extension"),
        F.coalesce(F.col("size_bytes"), F.lit(0)).alias("size_bytes"),
        is_one("is_inline").alias("inline"),
        file_path(F.col("release_bucket"), F.col("content_version_id"), ext, early_base, late_base).alias("path"),
    ).distinct()
    return rows


@in_display_order
def legacy_attachments(attachments: DataFrame, edges: DataFrame) -> DataFrame:
    """Live legacy attachments on an account (by AccountId or ParentId), its opportunities, live contacts or tasks."""
    live = attachments.where(F.col("IsDeleted") == 0)
    by_account = live.join(known_accounts_from(edges), F.col("AccountId") == F.col("account_id"))
    by_parent = live.join(_reach(edges, ("account", "opportunity", "contact", "task"), "ParentId"), "ParentId")
    cols = ["account_id", F.col("Id").alias("attachment_id"), F.col("ParentId").alias("parent_id"),
            F.col("Name").alias("name"), F.col("ContentType").alias("content_type"),
            F.col("BodyLength").alias("size_bytes"), F.col("Description").alias("description"),
            F.col("CreatedDate").alias("created")]
    rows = by_account.select(*cols).unionByName(by_parent.select(*cols)).distinct()
    return rows


def known_accounts_from(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("record_type") == "account").select("account_id")


# ---------------------------------------------------------------- deals and equipment


def account_quotes(quotes: DataFrame, edges: DataFrame, users: DataFrame) -> DataFrame:
    """Quotes on an account directly or on one of its opportunities, each once, with the creating user."""
    direct = quotes.join(known_accounts_from(edges), F.col("AccountId") == F.col("account_id"))
    via_opp = quotes.join(_reach(edges, ("opportunity",), "OpportunityId"), "OpportunityId")
    cols = ["account_id", F.col("Id").alias("quote_id"), F.col("Name").alias("name"),
            F.col("QuoteNumber").alias("quote_number"), F.col("Status").alias("status"),
            F.col("TotalPrice").alias("total_price"), F.col("ExpirationDate").alias("expires"),
            F.col("CreatedDate").alias("created"), F.col("CreatedById").alias("_creator")]
    rows = direct.select(*cols).unionByName(via_opp.select(*cols)).distinct()
    creators = users.select(F.col("Id").alias("_creator"), F.col("Name").alias("created_by"))
    return rows.join(creators, "_creator", "left").drop("_creator")


def stage_history(opp_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Each opportunity's ordered stage, amount and close-date changes, with its description and next step."""
    opps = opportunities.select(
        F.col("Id").alias("OpportunityId"), F.col("AccountId").alias("account_id"),
        F.col("Description").alias("description"), F.col("NextStep").alias("next_step"),
    )
    rows = opp_history.join(opps, "OpportunityId").select(
        "account_id", F.col("OpportunityId").alias("opportunity_id"), F.col("Id").alias("history_id"),
        F.date_trunc("second", F.col("CreatedDate")).alias("changed_at"), F.col("StageName").alias("stage"),
        F.col("Amount").alias("amount"), F.col("CloseDate").alias("close_date"), "description", "next_step",
    ).distinct()
    w = Window.partitionBy("opportunity_id").orderBy(F.col("changed_at").asc_nulls_first(), F.col("history_id"))
    return rows.withColumn("step", F.row_number().over(w))


@in_display_order
def serial_numbers(serials: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live extra serial-number records of each known account, newest first."""
    live = serials.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull()).join(
        known_accounts(accounts), F.col("AccountId") == F.col("account_id")
    )
    rows = live.select("account_id", F.col("Id").alias("serial_id"), F.col("Name").alias("serial"),
                       F.col("CreatedDate").alias("recorded"))
    return rows


def group_memberships(memberships: DataFrame, accounts: DataFrame) -> DataFrame:
    """Buying-group memberships of each account with the parent account's name, newest first."""
    parents = accounts.select(F.col("Id").alias("ParentAccountId"), F.col("Name").alias("parent_account"))
    rows = memberships.where(F.col("AccountId").isNotNull()).join(parents, "ParentAccountId", "left").select(
        F.col("AccountId").alias("account_id"), F.col("Id").alias("membership_id"), F.col("Name").alias("name"),
        F.col("MembershipStatus").alias("status"), F.col("CreatedDate").alias("created"), "parent_account",
    )
    return rows


@in_display_order
def training_records(training: DataFrame, edges: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Training reached directly, through an opportunity or through a live contact; each once, newest first."""
    direct = training.join(known_accounts_from(edges), F.col("AccountId") == F.col("account_id"))
    via_opp = training.join(_reach(edges, ("opportunity",), "OpportunityId"), "OpportunityId")
    via_contact = training.join(_reach(edges, ("contact",), "ContactId"), "ContactId")
    cols = ["account_id", "Id", "ContactId", "OpportunityId", "TrainingType", "Status", "Sonographer",
            "TrainingDate", "CompletionDate", "CreatedDate"]
    rows = reduce(DataFrame.unionByName, [d.select(*cols) for d in (direct, via_opp, via_contact)]).distinct()
    names = contacts.select(F.col("Id").alias("ContactId"), F.col("Name").alias("contact"))
    opps = opportunities.select(F.col("Id").alias("OpportunityId"), F.col("Name").alias("opportunity"))
    out = rows.join(names, "ContactId", "left").join(opps, "OpportunityId", "left").select(
        "account_id", F.col("Id").alias("training_id"), F.col("TrainingType").alias("training_type"),
        F.col("TrainingDate").alias("scheduled"), F.col("CompletionDate").alias("completed"),
        F.col("Status").alias("status"), F.col("Sonographer").alias("sonographer"), "contact", "opportunity",
        F.col("CreatedDate").alias("created"),
    )
    return out


@in_display_order
def contract_timeline(contracts: DataFrame) -> DataFrame:
    """Live contracts with start, co-signed, customer-signed and activated milestones, latest first."""
    live = contracts.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull())
    created_day = utc_text("CreatedDate", "yyyy-MM-dd")
    first_known = F.coalesce(real("ActivatedDate"), real("CustomerSignedDate"), real("StartDate"), created_day)
    term = F.col("ContractTerm")
    rows = live.select(
        F.col("AccountId").alias("account_id"), F.col("Id").alias("contract_id"), F.col("Name").alias("name"),
        F.col("ContractNumber").alias("number"), F.col("Status").alias("status"),
        first_known.alias("order_key"),
        iso_date("StartDate").alias("start"), iso_date("CompanySignedDate").alias("company_signed"),
        iso_date("CustomerSignedDate").alias("customer_signed"), iso_date("ActivatedDate").alias("activated"),
        F.when((term > 0) & ~F.isnan(term), term.cast("int")).alias("term_months"),
        text_flag("Shipped").alias("shipped"),
    )
    return rows


# ---------------------------------------------------------------- people and marketing


@in_display_order
def web_behavior(contacts: DataFrame, web: DataFrame) -> DataFrame:
    """Live contacts with web tracking, most visits first and unknown visits last, per account."""
    people = contacts.where((F.col("IsDeleted") == 0) & F.col("AccountId").isNotNull()).select(
        F.col("Id").alias("ContactId"), F.col("AccountId").alias("account_id"), F.col("Name").alias("contact"),
    )
    rows = people.join(web, "ContactId").select(
        "account_id", F.col("ContactId").alias("contact_id"), "contact", F.col("LeadGrade").alias("grade"),
        F.col("WebsiteVisits").alias("visits"), F.col("TotalPageViews").alias("page_views"),
        F.col("UniquePagesViewed").alias("unique_pages"),
        F.col("FirstConversionDate").alias("first_conversion"), F.col("FirstConversionEvent").alias("first_event"),
        F.col("RecentConversionDate").alias("recent_conversion"), F.col("RecentConversionEvent").alias("recent_event"),
        F.col("RecentVisit").alias("recent_visit"), F.col("FoundSiteVia").alias("found_via"),
    )
    return rows


def campaign_touches(members: DataFrame, campaigns: DataFrame, contacts: DataFrame, leads: DataFrame,
                     edges: DataFrame) -> DataFrame:
    """Campaign memberships reached by an account's live contacts or converted leads, with who and responded labels."""
    by_contact = members.join(_reach(edges, ("contact",), "ContactId"), "ContactId")
    by_lead = members.join(_reach(edges, ("lead",), "LeadId"), "LeadId")
    cols = ["account_id", "Id", "CampaignId", "ContactId", "LeadId", "Status", "HasResponded", "FirstRespondedDate",
            "CreatedDate"]
    rows = by_contact.select(*cols).unionByName(by_lead.select(*cols)).distinct()
    camp = campaigns.select(F.col("Id").alias("CampaignId"), F.col("Name").alias("campaign"),
                            F.col("Type").alias("campaign_type"), F.col("StartDate").alias("start_date"))
    people = contacts.select(F.col("Id").alias("ContactId"), F.col("Name").alias("_contact"),
                             F.col("Title").alias("contact_title"))
    lead_names = leads.select(F.col("Id").alias("LeadId"), F.col("FirstName").alias("_first"),
                              F.col("LastName").alias("_last"))
    joined = rows.join(camp, "CampaignId").join(people, "ContactId", "left").join(lead_names, "LeadId", "left")
    lead_label = F.trim(F.concat(F.coalesce(safe("_first"), F.lit("")), F.lit(" "),
                                 F.coalesce(safe("_last"), F.lit("")), F.lit(" (lead)")))
    who = (
        F.when(F.coalesce(F.col("_contact"), F.lit("")) != "", F.col("_contact"))
        .when(is_real("_first") | is_real("_last"), lead_label)
        .otherwise(F.lit("—"))
    )
    out = joined.select(
        "account_id", F.col("Id").alias("member_id"), "campaign", "campaign_type", "start_date", who.alias("who"),
        "contact_title", F.col("Status").alias("member_status"),
        F.when(is_one("HasResponded"), F.lit("Yes")).otherwise(F.lit("")).alias("responded"),
        F.col("FirstRespondedDate").alias("first_responded"), F.col("CreatedDate").alias("created"),
    )
    return out


# ---------------------------------------------------------------- more timeline sources


def touch_sms(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, sms_logs: DataFrame) -> DataFrame:
    """SMS linked to an account, its live contacts or opportunities, or naming the account id in its related ids."""
    links = parent_links(accounts, contacts, opportunities).select(
        "account_id", F.col("record_type").alias("ref_type"), F.col("record_id").alias("ref_id")
    )
    msgs = sms_logs.select(
        F.col("Id").alias("sms_id"), "ParentObjectId", "RelatedObjectIds",
        F.coalesce(F.col("ActivityDate"), F.col("CreatedDate")).alias("touch_ts"),
        direction_mark("Direction").alias("direction"),
        join_non_empty(" · ", F.concat_ws(" ", safe("CompanyNumber"), direction_mark("Direction"),
                                          safe("CustomerNumber")), safe("AgentName")).alias("meta"),
        cut(F.coalesce(real("Body"), safe("Subject"), F.lit("")), 1500).alias("body"),
    )
    keep = ["sms_id", "touch_ts", "direction", "meta", "body"]
    by_parent = msgs.where(F.col("ParentObjectId").isNotNull()).select(
        *keep, F.col("ParentObjectId").alias("ref_id"),
        F.explode(F.array(F.lit("account"), F.lit("contact"), F.lit("opportunity"))).alias("ref_type"),
    ).join(links, ["ref_type", "ref_id"]).select("account_id", *keep)
    acc_keys = known_accounts(accounts).where(F.length("account_id") == ACCOUNT_ID_LENGTH).select(
        "account_id", ascii_lower("account_id").alias("key")
    )
    by_text = related_id_windows(msgs, "sms_id", keep).join(acc_keys, "key").select("account_id", *keep)
    return by_parent.unionByName(by_text).distinct().select(
        "account_id", F.col("sms_id").alias("record_id"), F.lit("SMS").alias("kind"), "touch_ts",
        F.lit("SMS").alias("title"), "direction", "meta", "body",
    )


def touch_bookings(accounts: DataFrame, contacts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Demo bookings whose invitee address equals a live contact's address (case-blind), per account."""
    people = contacts.where(
        (F.col("IsDeleted") == 0) & F.col("Email").isNotNull() & (F.col("Email") != "")
    ).join(known_accounts(accounts), F.col("AccountId") == F.col("account_id")).select(
        "account_id", F.lower(F.col("Email")).alias("_address")
    ).distinct()
    canceled = is_one("EventCanceled") | is_one("InviteeCanceled")
    rows = bookings.select(
        F.col("Id").alias("record_id"), F.lower(F.col("InviteeEmail")).alias("_address"),
        F.col("EventStartTime").alias("touch_ts"),
        F.coalesce(real("EventSubject"), F.lit("Calendly demo")).alias("title"),
        F.when(canceled, F.lit("Canceled")).otherwise(F.lit("Scheduled")).alias("status"),
        F.when(canceled, safe("CancelReason")).alias("cancel_reason"),
        join_non_empty(" · ", safe("EventTypeName"), F.coalesce(safe("InviteeName"), safe("InviteeEmail")),
                       safe("PublisherName"), safe("Location")).alias("meta"),
    )
    return rows.where(F.col("_address").isNotNull()).join(people, "_address").drop("_address").distinct().select(
        "account_id", "record_id", F.lit("Demo").alias("kind"), "touch_ts", "title", "status", "cancel_reason", "meta"
    )


def touch_events(accounts: DataFrame, events: DataFrame, users: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Calendar events on an account (AccountId or WhatId), with rep and no-show / rescheduled / demo-done marks.

    ``links`` (account_id, record_id), as from ``reach.parent_links``, adds events on the records it names, such as
    the account's deals and cases.
    """
    ids = known_accounts(accounts)
    records = ids.withColumn("record", F.col("account_id")) if links is None else links.select(
        "account_id", F.col("record_id").alias("record"))
    owners = users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("_owner"))
    rows = events.join(owners, "OwnerId", "left").select(
        F.col("Id").alias("record_id"), "AccountId", "WhatId",
        text_to_timestamp("ActivityDate").alias("touch_ts"),
        F.coalesce(safe("Subject"), F.lit("(no subject)")).alias("title"),
        F.coalesce(real("Sales_Rep"), F.col("_owner")).alias("rep"),
        text_flag("Calendly_IsNoShow").alias("no_show"),
        text_flag("Calendly_IsRescheduled").alias("rescheduled"),
        is_real("Demo_Completed_Date").alias("demo_done"),
        F.coalesce(safe("Description"), F.lit("")).alias("body"),
    )
    keep = ["record_id", "touch_ts", "title", "rep", "no_show", "rescheduled", "demo_done", "body"]
    by_account = rows.join(ids, F.col("AccountId") == F.col("account_id")).select("account_id", *keep)
    by_what = rows.join(records, F.col("WhatId") == F.col("record")).select("account_id", *keep)
    return by_account.unionByName(by_what).distinct().select(
        "account_id", "record_id", F.lit("Event").alias("kind"), "touch_ts", "title", "rep", "no_show",
        "rescheduled", "demo_done", "body",
    )


def touch_visits(accounts: DataFrame, waypoints: DataFrame, users: DataFrame, routes: DataFrame) -> DataFrame:
    """Rep visits to an account with rep, route and arrival–departure times."""
    reps = users.select(F.col("Id").alias("OwnerId"), F.col("Name").alias("rep"))
    route = routes.select(F.col("Id").alias("RouteId"), F.col("Name").alias("route"),
                          F.col("TravelDistance").alias("route_miles"))
    arrive = utc_text("ArrivalTime", "HH:mm")
    leave = utc_text("DepartureTime", "HH:mm")
    span = F.when(arrive.isNotNull() & leave.isNotNull(), F.concat(arrive, F.lit("–"), leave)).otherwise(
        F.coalesce(arrive, leave)
    )
    rows = waypoints.join(known_accounts(accounts), F.col("AccountId") == F.col("account_id")).join(
        reps, "OwnerId", "left"
    ).join(route, "RouteId", "left")
    return rows.select(
        "account_id", F.col("Id").alias("record_id"), F.lit("Visit").alias("kind"),
        text_to_timestamp("VisitDate").alias("touch_ts"), F.lit("In-person visit").alias("title"), "rep", "route",
        span.alias("time_range"), F.coalesce(safe("Notes"), F.lit("")).alias("body"),
    ).distinct()


def timeline_sources(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, users: DataFrame,
                     sms_logs: DataFrame, bookings: DataFrame, events: DataFrame, waypoints: DataFrame,
                     routes: DataFrame) -> list[DataFrame]:
    """The optional timeline sources as candidate rows (account_id, record_id, kind, touch_ts, title)."""
    cols = ["account_id", "record_id", "kind", "touch_ts", "title"]
    return [
        touch_sms(accounts, contacts, opportunities, sms_logs).select(*cols),
        touch_bookings(accounts, contacts, bookings).select(*cols),
        touch_events(accounts, events, users).select(*cols),
        touch_visits(accounts, waypoints, users, routes).select(*cols),
    ]
