"""Streaming jobs over export tables that keep growing: running counts that survive restarts.

Each job reads one table as a file stream, removes repeated rows by the
record Id (state kept for every Id ever seen, so copies count once however
far apart they arrive), and keeps per-key aggregates. No watermark is used:
rows older than rows already seen still count in their own day. See
``runner`` for how results are made durable and restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.functions.columns import count_true, utc_date
from crmscope.functions.kinds import with_task_kind
from crmscope.operators.contacts import ENGAGEMENT_SUMS
from crmscope.operators.touches import TASK_KINDS_CTE
from crmscope.sources.snapshot import SCHEMAS, table_path
from crmscope.streaming.runner import read_stream, run_keyed_aggregate

TOUCH_COUNTS_SCHEMA = T.StructType(
    [T.StructField("account_id", T.StringType()), T.StructField("kind", T.StringType()),
     T.StructField("touches", T.LongType())]
)

FIELD_CHANGE_SCHEMA = T.StructType(
    [T.StructField("object_type", T.StringType()), T.StructField("field", T.StringType()),
     T.StructField("day", T.DateType()), T.StructField("changes", T.LongType()),
     T.StructField("records", T.LongType())]
)

EMAIL_SENDS_SCHEMA = T.StructType(
    [T.StructField("list_email_id", T.StringType()), T.StructField("day", T.DateType()),
     T.StructField("sends", T.LongType()), T.StructField("opened", T.LongType()),
     T.StructField("bounced", T.LongType())]
)

CONTACT_ENGAGEMENT_SCHEMA = T.StructType(
    [T.StructField("contact_id", T.StringType()), T.StructField("months", T.LongType())]
    + [T.StructField(name, T.LongType()) for name, _ in ENGAGEMENT_SUMS]
    + [T.StructField("last_window", T.TimestampType())]
)


def touch_counts_stream(spark: SparkSession, tasks_path: str, checkpoint: str | None = None) -> DataFrame:
    """Running count of distinct tasks per account and touch kind."""
    tasks = read_stream(spark, tasks_path, SCHEMAS["tasks"]).dropDuplicates(["Id"])
    updates = (
        with_task_kind(tasks.where(F.col("AccountId").isNotNull()))
        .groupBy(F.col("AccountId").alias("account_id"), "kind")
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    return run_keyed_aggregate(spark, "touch_counts_stream", tasks_path, updates, ["account_id", "kind"],
                               ["touches"], TOUCH_COUNTS_SCHEMA, checkpoint)


def field_change_stream(spark: SparkSession, history_path: str, checkpoint: str | None = None) -> DataFrame:
    """Running counts of field changes (distinct history Ids) and changed records per object type, field, day.

    Distinct records per key need their own de-duplication, so the two counts
    run as two streams over the same files, each with its own checkpoint, and
    their results are joined by key.
    """
    keyed = read_stream(spark, history_path, SCHEMAS["field_history"]).select(
        "Id", "ParentId", F.col("ParentSobjectType").alias("object_type"), F.col("Field").alias("field"),
        utc_date("CreatedDate").alias("day"),
    )
    keys = ["object_type", "field", "day"]
    changes = keyed.dropDuplicates(["Id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("changes"))
    records = keyed.dropDuplicates([*keys, "ParentId"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    base = checkpoint
    c = run_keyed_aggregate(
        spark, "field_change_stream_changes", history_path, changes, keys, ["changes"],
        T.StructType([f for f in FIELD_CHANGE_SCHEMA.fields if f.name != "records"]),
        f"{base}/changes" if base else None,
    )
    r = run_keyed_aggregate(
        spark, "field_change_stream_records", history_path, records, keys, ["records"],
        T.StructType([f for f in FIELD_CHANGE_SCHEMA.fields if f.name != "changes"]),
        f"{base}/records" if base else None,
    )
    on = [c[k].eqNullSafe(r[k]) for k in keys]
    joined = c.join(r, on[0] & on[1] & on[2], "full")
    return joined.select(
        *[F.coalesce(c[k], r[k]).alias(k) for k in keys],
        F.coalesce(c["changes"], F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce(r["records"], F.lit(0)).cast("bigint").alias("records"),
    )


def email_sends_stream(spark: SparkSession, sends_path: str, checkpoint: str | None = None) -> DataFrame:
    """Daily sends, opens and bounces per marketing e-mail; each send Id counted once."""
    sends = read_stream(spark, sends_path, SCHEMAS["email_sends"]).dropDuplicates(["Id"])
    result = F.col("Result")
    updates = sends.groupBy(F.col("ListEmailId").alias("list_email_id"), utc_date("CreatedDate").alias("day")).agg(
        F.count(F.lit(1)).alias("sends"),
        count_true(result.isin("Opened", "Clicked")).alias("opened"),
        count_true(result == "Bounced").alias("bounced"),
    )
    return run_keyed_aggregate(spark, "email_sends_stream", sends_path, updates, ["list_email_id", "day"],
                               ["sends", "opened", "bounced"], EMAIL_SENDS_SCHEMA, checkpoint)


def contact_engagement_stream(spark: SparkSession, metrics_path: str, checkpoint: str | None = None) -> DataFrame:
    """Per-contact engagement totals over the monthly metric rows seen so far."""
    metrics = read_stream(spark, metrics_path, SCHEMAS["contact_metrics"]).dropDuplicates(["Id"])
    updates = metrics.groupBy(F.col("ContactId").alias("contact_id")).agg(
        F.count(F.lit(1)).alias("months"),
        *[F.sum(F.coalesce(F.col(src), F.lit(0))).cast("bigint").alias(name) for name, src in ENGAGEMENT_SUMS],
        F.max("EndDateTime").alias("last_window"),
    )
    return run_keyed_aggregate(
        spark, "contact_engagement_stream", metrics_path, updates, ["contact_id"],
        ["months", *[n for n, _ in ENGAGEMENT_SUMS], "last_window"], CONTACT_ENGAGEMENT_SCHEMA, checkpoint,
    )


def touch_counts_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the task-touch stream over a snapshot's tasks table (resumes from its checkpoint)."""
    return touch_counts_stream(spark, table_path(base, "tasks"))


def field_change_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the field-change stream over a snapshot's field history (resumes from its checkpoint)."""
    return field_change_stream(spark, table_path(base, "field_history"))


def email_sends_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the marketing-send stream over a snapshot's sends table (resumes from its checkpoint)."""
    return email_sends_stream(spark, table_path(base, "email_sends"))


def contact_engagement_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the engagement stream over a snapshot's monthly metrics (resumes from its checkpoint)."""
    return contact_engagement_stream(spark, table_path(base, "contact_metrics"))


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests
# The final result of each stream equals a batch aggregate over all rows read.

TOUCH_COUNTS_STREAM_SQL = f"""WITH {TASK_KINDS_CTE}
SELECT AccountId AS account_id, kind, count(DISTINCT task_id) AS touches
FROM task_kinds WHERE AccountId IS NOT NULL GROUP BY ALL"""

FIELD_CHANGE_STREAM_SQL = """SELECT ParentSobjectType AS object_type, Field AS field,
  CAST(timezone('UTC', CreatedDate) AS DATE) AS day, count(DISTINCT Id) AS changes, count(DISTINCT ParentId) AS records
FROM field_history GROUP BY ALL"""

EMAIL_SENDS_STREAM_SQL = """WITH s AS (SELECT DISTINCT Id, ListEmailId, CreatedDate, Result FROM email_sends)
SELECT ListEmailId AS list_email_id, CAST(timezone('UTC', CreatedDate) AS DATE) AS day, count(*) AS sends,
  count(*) FILTER (WHERE Result IN ('Opened', 'Clicked')) AS opened, count(*) FILTER (WHERE Result = 'Bounced') AS bounced
FROM s GROUP BY ALL"""

CONTACT_ENGAGEMENT_STREAM_SQL = """WITH m AS (SELECT DISTINCT * FROM contact_metrics)
SELECT ContactId AS contact_id, count(*) AS months,
  CAST(sum(coalesce(EmailsSent, 0)) AS BIGINT) AS sent, CAST(sum(coalesce(EmailsOpened, 0)) AS BIGINT) AS opens,
  CAST(sum(coalesce(EmailsClicked, 0)) AS BIGINT) AS clicks, CAST(sum(coalesce(EmailsReplied, 0)) AS BIGINT) AS replies,
  CAST(sum(coalesce(CallsConnect, 0)) AS BIGINT) AS connected,
  CAST(sum(coalesce(CallsLeftVoicemail, 0)) AS BIGINT) AS voicemails, max(timezone('UTC', EndDateTime)) AS last_window
FROM m GROUP BY 1"""
