"""Contact views: display names, flags, training progress, engagement and shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import cut, is_real, iso_date, safe, text_flag, utc_date
from crmscope.functions.kinds import with_task_kind
from crmscope.operators.touches import TASK_KINDS_CTE

ENGAGEMENT_SUMS = (
    ("sent", "EmailsSent"),
    ("opens", "EmailsOpened"),
    ("clicks", "EmailsClicked"),
    ("replies", "EmailsReplied"),
    ("connected", "CallsConnect"),
    ("voicemails", "CallsLeftVoicemail"),
)


def live_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.where(F.col("IsDeleted") == 0)


def display_name() -> F.Column:
    """Name trimmed; else first and last name joined by a blank; else '(no name)'."""
    name = F.trim(safe("Name"))
    first_last = F.trim(F.concat_ws(" ", F.coalesce(safe("FirstName"), F.lit("")),
                                    F.coalesce(safe("LastName"), F.lit(""))))
    return (
        F.when(F.coalesce(name, F.lit("")) != "", name)
        .when(first_last != "", first_last)
        .otherwise(F.lit("(no name)"))
    )


def account_contacts(contacts: DataFrame) -> DataFrame:
    """Live contacts with an account, with a display name and missing markers turned to NULL."""
    return live_contacts(contacts).where(F.col("AccountId").isNotNull()).select(
        F.col("Id").alias("contact_id"),
        F.col("AccountId").alias("account_id"),
        display_name().alias("display_name"),
        safe("Title").alias("title"),
        safe("Email").alias("email"),
        safe("Phone").alias("phone"),
    )


# Text flags of a contact and the flag name each one gives.
CONTACT_TEXT_FLAGS = (
    ("left_company", "No_longer_at_Company"),
    ("primary", "Primary_Contact"),
    ("confirmed", "Contact_Confirmed"),
    ("do_not_call", "DoNotCall"),
    ("email_opt_out", "HasOptedOutOfEmail"),
    ("certified", "Certification"),
    ("cardiac_certified", "Cardiac_Certification"),
)


def contact_flags(contacts: DataFrame) -> DataFrame:
    """Flags of each live contact in long form; 'confirmed' carries its date, 'grade' the grade."""
    none = F.lit(None).cast("string")
    entries = []
    for name, c in CONTACT_TEXT_FLAGS:
        value = F.when(is_real("Confirmed_Date"), cut("Confirmed_Date", 10)) if name == "confirmed" else none
        entries.append(F.when(text_flag(c), F.struct(F.lit(name).alias("flag"), value.alias("value"))))
    entries.append(F.when(is_real("EmailBouncedDate"), F.struct(F.lit("bounced").alias("flag"), none.alias("value"))))
    grade = F.struct(F.lit("grade").alias("flag"), F.col("pi_grade").alias("value"))
    entries.append(F.when(is_real("pi_grade"), grade))
    rows = live_contacts(contacts).select(F.col("Id").alias("contact_id"), F.explode(F.array(*entries)).alias("e"))
    return rows.where(F.col("e").isNotNull()).select("contact_id", "e.flag", "e.value")


# Milestone slots of the two training tracks; the cardiac track has two slots that are never used.
TRAINING_TRACKS = (
    ("abdominal", ("Abdomen_M1", "Abdomen_M2", "Abdomen_M3", "Abdominal_M4", "Abdominal_M5")),
    ("cardiac", ("Cardiac_M1", "Cardiac_M2", None, None, "Cardiac_M5")),
)


def training_milestones(contacts: DataFrame) -> DataFrame:
    """Filled slots of five and latest date (as text) per live contact and track with any progress."""
    tracks = []
    for track, slots in TRAINING_TRACKS:
        used = [s for s in slots if s]
        filled = sum((F.when(is_real(s), F.lit(1)).otherwise(F.lit(0)) for s in used), F.lit(0))
        latest = F.greatest(*[F.when(is_real(s), cut(s, 10)) for s in used])
        tracks.append(F.struct(F.lit(track).alias("track"), filled.alias("filled"), latest.alias("latest")))
    return (
        live_contacts(contacts)
        .select(F.col("Id").alias("contact_id"), F.explode(F.array(*tracks)).alias("t"))
        .select("contact_id", "t.track", F.col("t.filled").cast("int").alias("filled"), F.lit(5).alias("total"),
                F.col("t.latest").alias("latest"))
        .where(F.col("filled") > 0)
    )


def contact_engagement(contacts: DataFrame, metrics: DataFrame, since: str = "2025-06-01") -> DataFrame:
    """Per live named contact, engagement sums over monthly metrics since a date.

    Accounts whose contacts have no sends, connects or voicemails at all in
    the window are dropped. The per-account check is an aggregate joined back
    by key, not a window, so one large account never lands in a single task.
    """
    people = live_contacts(contacts).where(F.col("AccountId").isNotNull() & F.col("Name").isNotNull()).select(
        F.col("Id").alias("contact_id"), F.col("AccountId").alias("account_id"), F.col("Name").alias("name"),
        F.col("Title").alias("title"),
    )
    counted = metrics.where(iso_date("Month") >= F.lit(since).cast("date")).select(
        F.col("ContactId").alias("contact_id"), "EndDateTime",
        *[src for _, src in ENGAGEMENT_SUMS], "EmailsHardBounced", "EmailsSoftBounced",
    ).join(people.select("contact_id"), "contact_id", "left_semi")
    per_contact = counted.groupBy("contact_id").agg(
        *[F.sum(F.coalesce(F.col(src), F.lit(0))).alias(name) for name, src in ENGAGEMENT_SUMS],
        F.sum(F.coalesce(F.col("EmailsHardBounced"), F.lit(0)) + F.coalesce(F.col("EmailsSoftBounced"), F.lit(0)))
        .alias("bounces"),
        F.max("EndDateTime").alias("last_window"),
    )
    rows = people.join(per_contact, "contact_id", "left").select(
        "account_id", "contact_id", "name", "title",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("sent", "opens", "clicks", "replies", "bounces", "connected", "voicemails")],
        "last_window",
    ).withColumn("score", F.col("opens") + F.col("clicks") + F.col("replies") + F.col("connected"))
    active = rows.groupBy("account_id").agg(
        F.sum(F.col("sent") + F.col("connected") + F.col("voicemails")).alias("_reach")
    ).where(F.col("_reach") > 0)
    return rows.join(active.select("account_id"), "account_id", "left_semi")


def engagement_trend(contacts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Monthly engagement per account, summed over its live contacts' metric rows."""
    people = live_contacts(contacts).where(F.col("AccountId").isNotNull()).select(
        F.col("Id").alias("ContactId"), F.col("AccountId").alias("account_id")
    )
    rows = metrics.join(people, "ContactId", "inner").withColumn("month", iso_date("Month"))
    return rows.groupBy("account_id", "month").agg(
        F.countDistinct("ContactId").alias("contacts"),
        *[F.coalesce(F.sum(F.coalesce(F.col(src), F.lit(0))), F.lit(0)).cast("bigint").alias(name)
          for name, src in ENGAGEMENT_SUMS],
    )


def contact_email_collisions(contacts: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) held by two or more live contacts, with their accounts."""
    addr = F.lower(F.trim(F.col("Email")))
    rows = live_contacts(contacts).select(addr.alias("address"), "Id", "AccountId").where(
        F.col("address").isNotNull() & (F.col("address") != "")
    )
    return rows.groupBy("address").agg(
        F.countDistinct("Id").alias("contacts"), F.countDistinct("AccountId").alias("accounts")
    ).where(F.col("contacts") >= 2)


def contact_conversations(contacts: DataFrame, tasks: DataFrame, call_logs: DataFrame, sms_logs: DataFrame,
                          gap_days: int = 7) -> DataFrame:
    """Calls and text messages with each live contact, grouped wherever more than ``gap_days`` pass without any.

    All touches of a day belong together, so they are summed up first and only days are put in order,
    however often a number was dialled. Repeated and late rows change nothing.
    """
    if gap_days < 1:
        raise ValueError(f"gap_days must be 1 or more: {gap_days}")
    logged = [rows.select(F.col("ParentObjectId").alias("contact_id"), "Id", F.lit(kind).alias("kind"),
                          F.coalesce("ActivityDate", "CreatedDate").alias("at"))
              for rows, kind in ((call_logs, "Call"), (sms_logs, "SMS"))]
    noted = with_task_kind(tasks).where(F.col("kind").isin("Call", "SMS")).select(
        F.col("WhoId").alias("contact_id"), "Id", "kind", F.col("CreatedDate").alias("at"))
    live = contacts.where(F.col("IsDeleted") == 0).select(F.col("Id").alias("contact_id"))
    touches = noted.unionByName(logged[0]).unionByName(logged[1]).join(live, "contact_id").distinct()
    days = touches.groupBy("contact_id", utc_date("at").alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count_if(F.col("kind") == "Call").alias("calls"),
        F.count_if(F.col("kind") == "SMS").alias("texts"))
    in_order = Window.partitionBy("contact_id").orderBy("day")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    parts = days.withColumn("starts", F.when(silence <= gap_days * 86_400_000_000, 0).otherwise(1)).withColumn(
        "number", F.sum("starts").over(in_order))
    return parts.groupBy("contact_id", "number").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("calls").alias("calls"),
        F.sum("texts").alias("texts")).drop("number")


def contact_last_touch(contacts: DataFrame, tasks: DataFrame, call_logs: DataFrame) -> DataFrame:
    """Per live contact: tasks and call logs aimed at the person, counts and latest times."""
    people = live_contacts(contacts).select(F.col("Id").alias("contact_id"), F.col("AccountId").alias("account_id"))
    task_side = (
        tasks.where(F.col("WhoId").isNotNull())
        .groupBy(F.col("WhoId").alias("contact_id"))
        .agg(F.countDistinct("Id").alias("tasks"), F.max("CreatedDate").alias("last_task"))
    )
    call_side = (
        call_logs.where(F.col("ParentObjectId").isNotNull())
        .groupBy(F.col("ParentObjectId").alias("contact_id"))
        .agg(F.countDistinct("Id").alias("calls"),
             F.max(F.coalesce(F.col("ActivityDate"), F.col("CreatedDate"))).alias("last_call"))
    )
    rows = people.join(task_side, "contact_id", "left").join(call_side, "contact_id", "left")
    return rows.select(
        "contact_id", "account_id",
        F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
        "last_task", "last_call",
        F.greatest(F.col("last_task"), F.col("last_call")).alias("last_touch"),
    )



# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

_MISSING = "({c} IS NULL OR lower(trim({c})) IN ('nan', 'nat', 'none', 'null'))"
_REAL = "(NOT " + _MISSING + " AND trim({c}) <> '')"
_FLAG = "coalesce(lower(trim({c})) NOT IN ('', '0', 'false', 'no', 'n', 'f', 'none', 'nan', 'nat', 'null'), false)"


def _safe_sql(c: str) -> str:
    return f"CASE WHEN {_MISSING.format(c=c)} THEN NULL ELSE {c} END"


ACCOUNT_CONTACTS_SQL = f"""WITH c AS (
  SELECT Id, AccountId, {_safe_sql('Name')} AS nm, coalesce({_safe_sql('FirstName')}, '') AS fn,
    coalesce({_safe_sql('LastName')}, '') AS ln, Title, Email, Phone
  FROM contacts WHERE IsDeleted = 0 AND AccountId IS NOT NULL
)
SELECT Id AS contact_id, AccountId AS account_id,
  CASE WHEN coalesce(trim(nm), '') <> '' THEN trim(nm)
       WHEN trim(fn || ' ' || ln) <> '' THEN trim(fn || ' ' || ln) ELSE '(no name)' END AS display_name,
  {_safe_sql('Title')} AS title, {_safe_sql('Email')} AS email, {_safe_sql('Phone')} AS phone
FROM c"""

_CONTACT_FLAG_ROWS = "\nUNION ALL ".join(
    f"SELECT Id AS contact_id, '{name}' AS flag, "
    + (f"CASE WHEN {_REAL.format(c='Confirmed_Date')} THEN substr(Confirmed_Date, 1, 10) END"
       if name == "confirmed" else "CAST(NULL AS VARCHAR)")
    + f" AS value FROM live WHERE {_FLAG.format(c=col)}"
    for name, col in CONTACT_TEXT_FLAGS
)

CONTACT_FLAGS_SQL = f"""WITH live AS (SELECT * FROM contacts WHERE IsDeleted = 0)
{_CONTACT_FLAG_ROWS}
UNION ALL SELECT Id, 'bounced', NULL FROM live WHERE {_REAL.format(c='EmailBouncedDate')}
UNION ALL SELECT Id, 'grade', pi_grade FROM live WHERE {_REAL.format(c='pi_grade')}"""


def _slots_sql(slots) -> str:
    return ", ".join(f"CASE WHEN {_REAL.format(c=s)} THEN substr({s}, 1, 10) END" if s else "NULL" for s in slots)


TRAINING_MILESTONES_SQL = "\nUNION ALL ".join(
    f"""SELECT contact_id, '{track}' AS track, CAST(len(v) AS INTEGER) AS filled, 5 AS total, list_max(v) AS latest
FROM (SELECT Id AS contact_id, list_filter([{_slots_sql(slots)}], lambda x: x IS NOT NULL) AS v
      FROM contacts WHERE IsDeleted = 0) WHERE len(v) > 0"""
    for track, slots in TRAINING_TRACKS
)

CONTACT_ENGAGEMENT_SQL = """WITH p AS (
  SELECT Id, AccountId, Name, Title FROM contacts WHERE IsDeleted = 0 AND AccountId IS NOT NULL AND Name IS NOT NULL
),
m AS (
  SELECT ContactId, sum(coalesce(EmailsSent, 0)) AS sent, sum(coalesce(EmailsOpened, 0)) AS opens,
    sum(coalesce(EmailsClicked, 0)) AS clicks, sum(coalesce(EmailsReplied, 0)) AS replies,
    sum(coalesce(EmailsHardBounced, 0) + coalesce(EmailsSoftBounced, 0)) AS bounces,
    sum(coalesce(CallsConnect, 0)) AS connected, sum(coalesce(CallsLeftVoicemail, 0)) AS voicemails,
    max(timezone('UTC', EndDateTime)) AS last_window
  FROM contact_metrics
  WHERE (CASE WHEN regexp_matches(substr(Month, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(Month, 1, 10) AS DATE) END) >= DATE '2025-06-01'
  GROUP BY 1
),
r AS (
  SELECT p.AccountId AS account_id, p.Id AS contact_id, p.Name AS name, p.Title AS title,
    CAST(coalesce(m.sent, 0) AS BIGINT) AS sent, CAST(coalesce(m.opens, 0) AS BIGINT) AS opens,
    CAST(coalesce(m.clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(m.replies, 0) AS BIGINT) AS replies,
    CAST(coalesce(m.bounces, 0) AS BIGINT) AS bounces, CAST(coalesce(m.connected, 0) AS BIGINT) AS connected,
    CAST(coalesce(m.voicemails, 0) AS BIGINT) AS voicemails, m.last_window
  FROM p LEFT JOIN m ON m.ContactId = p.Id
)
SELECT *, opens + clicks + replies + connected AS score FROM r
WHERE account_id IN (SELECT account_id FROM r GROUP BY 1 HAVING sum(sent + connected + voicemails) > 0)"""

ENGAGEMENT_TREND_SQL = """SELECT c.AccountId AS account_id,
  CASE WHEN regexp_matches(substr(m.Month, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN try_cast(substr(m.Month, 1, 10) AS DATE) END AS month,
  count(DISTINCT m.ContactId) AS contacts,
  CAST(sum(coalesce(EmailsSent, 0)) AS BIGINT) AS sent, CAST(sum(coalesce(EmailsOpened, 0)) AS BIGINT) AS opens,
  CAST(sum(coalesce(EmailsClicked, 0)) AS BIGINT) AS clicks, CAST(sum(coalesce(EmailsReplied, 0)) AS BIGINT) AS replies,
  CAST(sum(coalesce(CallsConnect, 0)) AS BIGINT) AS connected,
  CAST(sum(coalesce(CallsLeftVoicemail, 0)) AS BIGINT) AS voicemails
FROM contact_metrics m JOIN contacts c ON c.Id = m.ContactId
WHERE c.IsDeleted = 0 AND c.AccountId IS NOT NULL GROUP BY 1, 2"""

CONTACT_EMAIL_COLLISIONS_SQL = """SELECT lower(trim(Email)) AS address, count(DISTINCT Id) AS contacts,
  count(DISTINCT AccountId) AS accounts
FROM contacts WHERE IsDeleted = 0 AND Email IS NOT NULL AND lower(trim(Email)) <> ''
GROUP BY 1 HAVING count(DISTINCT Id) >= 2"""

CONTACT_LAST_TOUCH_SQL = """WITH t AS (
  SELECT WhoId, count(DISTINCT Id) AS n, max(timezone('UTC', CreatedDate)) AS last_task FROM tasks GROUP BY 1
),
k AS (
  SELECT ParentObjectId, count(DISTINCT Id) AS n,
    max(timezone('UTC', coalesce(ActivityDate, CreatedDate))) AS last_call
  FROM call_logs GROUP BY 1
)
SELECT c.Id AS contact_id, c.AccountId AS account_id, coalesce(t.n, 0) AS tasks, coalesce(k.n, 0) AS calls,
  t.last_task, k.last_call, greatest(t.last_task, k.last_call) AS last_touch
FROM contacts c LEFT JOIN t ON t.WhoId = c.Id LEFT JOIN k ON k.ParentObjectId = c.Id
WHERE c.IsDeleted = 0"""


CONTACT_CONVERSATIONS_SQL = f"""WITH {TASK_KINDS_CTE},
t AS (
  SELECT WhoId AS contact_id, task_id AS id, kind, timezone('UTC', CreatedDate) AS ts FROM task_kinds WHERE kind IN ('Call', 'SMS')
  UNION SELECT ParentObjectId, Id, 'Call', timezone('UTC', coalesce(ActivityDate, CreatedDate)) FROM call_logs
  UNION SELECT ParentObjectId, Id, 'SMS', timezone('UTC', coalesce(ActivityDate, CreatedDate)) FROM sms_logs
),
g AS (
  SELECT t.*, coalesce(ts > lag(ts) OVER w + INTERVAL 7 DAY, true) AS starts FROM t JOIN contacts c ON c.Id = t.contact_id
  WHERE c.IsDeleted = 0 WINDOW w AS (PARTITION BY t.contact_id ORDER BY ts, t.id)
),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY contact_id ORDER BY ts, id) AS number FROM g)
SELECT contact_id, min(ts) AS started, max(ts) AS ended, count(*) FILTER (kind = 'Call') AS calls,
  count(*) FILTER (kind = 'SMS') AS texts
FROM n GROUP BY contact_id, number"""
