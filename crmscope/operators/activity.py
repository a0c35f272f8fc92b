"""Marketing, dialer and reading-service rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import count_true, text_flag, utc_month
from crmscope.operators.stats import lower_quantile


def recipient_address():
    """Recipient address trimmed and lower-cased; NULL when missing or empty."""
    a = F.lower(F.trim(F.col("EmailAddress")))
    return F.when(a != "", a)


def email_list_summary(email_sends: DataFrame) -> DataFrame:
    """Per marketing e-mail: sends, distinct recipients, opens, clicks, bounces and send window."""
    # Rows sharing an Id are identical copies: a distinct over the used columns keeps one of each.
    sends = email_sends.select("Id", "ListEmailId", "EmailAddress", "Result", "CreatedDate").distinct()
    result = F.col("Result")
    return sends.groupBy(F.col("ListEmailId").alias("list_email_id")).agg(
        F.count(F.lit(1)).alias("sends"),
        F.countDistinct(recipient_address()).alias("recipients"),
        count_true(result.isin("Opened", "Clicked")).alias("opened"),
        count_true(result == "Clicked").alias("clicked"),
        count_true(result == "Bounced").alias("bounced"),
        F.min("CreatedDate").alias("first_sent"),
        F.max("CreatedDate").alias("last_sent"),
    )


def approx_list_reach(email_sends: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recipient addresses per marketing e-mail (HyperLogLog++, ~``rsd`` error).

    Repeated rows need no de-duplication: a sketch of distinct values is
    insensitive to copies, so this is one pass with map-side partial sketches.
    """
    return email_sends.groupBy(F.col("ListEmailId").alias("list_email_id")).agg(
        F.approx_count_distinct(recipient_address(), rsd).cast("bigint").alias("reach")
    )


SKETCH_SIZE = 14  # as a power of two: hashes kept for each e-mail; estimates are then off by 0.8 % as a rule
BLOCK = 100  # e-mails whose summaries are compared together


def recipient_summaries(email_sends: DataFrame) -> DataFrame:
    """A sketch of the recipients of each marketing e-mail: (list_email_id, recipients), 128 KB each at most."""
    return email_sends.groupBy(F.col("ListEmailId").alias("list_email_id")).agg(
        F.theta_sketch_agg(recipient_address(), SKETCH_SIZE).alias("recipients"))


def with_new_sends(summaries: DataFrame, email_sends: DataFrame) -> DataFrame:
    """Stored summaries with further sends added; the earlier sends are not read again."""
    return summaries.unionByName(recipient_summaries(email_sends)).groupBy("list_email_id").agg(
        F.theta_union_agg("recipients", SKETCH_SIZE).alias("recipients"))


def campaign_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated recipients that any two marketing e-mails share and have together, from their summaries.

    Every pair is part of the result. Summaries are dealt to blocks of about a hundred, and each pair of
    blocks is compared by itself.
    """
    blocks = summaries.count() // BLOCK + 1
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    own = F.pmod(F.hash("list_email_id"), F.lit(blocks))
    a = summaries.select(F.col("list_email_id").alias("list_a"), F.col("recipients").alias("a"), own.alias("row"),
                         F.explode(numbers).alias("column"))
    b = summaries.select(F.col("list_email_id").alias("list_b"), F.col("recipients").alias("b"), F.explode(numbers).alias("row"),
                         own.alias("column"))
    return a.join(b, ["row", "column"]).where("list_a < list_b").select(
        "list_a", "list_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE)).alias("together"))


def call_outcome_summary(call_logs: DataFrame) -> DataFrame:
    """Per agent: distinct calls, connected calls, connected talk time and outbound calls."""
    calls = call_logs.select("Id", "AgentName", "ConnectedDuration", "CallType").distinct()
    connected = F.coalesce(F.col("ConnectedDuration") > 0, F.lit(False))
    return calls.groupBy(F.col("AgentName").alias("agent")).agg(
        F.count(F.lit(1)).alias("calls"),
        count_true(connected).alias("connected"),
        F.coalesce(F.sum(F.when(connected, F.col("ConnectedDuration"))), F.lit(0.0)).cast("double").alias(
            "talk_seconds"
        ),
        count_true(F.lower(F.col("CallType")) == "outbound").alias("outbound"),
    )


def case_callback_sla(cases: DataFrame) -> DataFrame:
    """Per priority: cases, called back, completed, lower-median minutes to first callback, STAT cases."""
    minutes = (F.unix_micros("X1st_Callback_Time") - F.unix_micros("CreatedDate")) / F.lit(60_000_000.0)
    rows = cases.select(
        F.col("Priority").alias("priority"), "X1st_Callback_Time", "X1st_Callback_Completed_At",
        text_flag("STAT").alias("_stat"), minutes.alias("_minutes"),
    )
    counts = rows.groupBy("priority").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("X1st_Callback_Time").alias("called_back"),
        F.count("X1st_Callback_Completed_At").alias("completed"),
        count_true(F.col("_stat")).alias("stat_cases"),
    )
    median = lower_quantile(rows, ["priority"], "_minutes", 0.5, out="median_minutes")
    on = counts["priority"].eqNullSafe(median["priority"])
    return counts.join(median, on, "left").select(
        counts["priority"], "cases", "called_back", "completed", "median_minutes", "stat_cases"
    )


def case_volume_by_month(cases: DataFrame) -> DataFrame:
    """Cases per UTC month and scan type, with STAT and closed counts."""
    return cases.groupBy(utc_month("CreatedDate").alias("month"), F.col("Type_of_Scan").alias("scan_type")).agg(
        F.count(F.lit(1)).alias("cases"),
        count_true(text_flag("STAT")).alias("stat_cases"),
        F.count("ClosedDate").alias("closed"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

_STAT = "coalesce(lower(trim(STAT)) NOT IN ('', '0', 'false', 'no', 'n', 'f', 'none', 'nan', 'nat', 'null'), false)"

EMAIL_LIST_SUMMARY_SQL = """WITH s AS (SELECT DISTINCT * FROM email_sends)
SELECT ListEmailId AS list_email_id, count(DISTINCT Id) AS sends,
  count(DISTINCT nullif(lower(trim(EmailAddress)), '')) AS recipients,
  count(*) FILTER (WHERE Result IN ('Opened', 'Clicked')) AS opened, count(*) FILTER (WHERE Result = 'Clicked') AS clicked,
  count(*) FILTER (WHERE Result = 'Bounced') AS bounced,
  min(timezone('UTC', CreatedDate)) AS first_sent, max(timezone('UTC', CreatedDate)) AS last_sent
FROM s GROUP BY 1"""

CALL_OUTCOME_SUMMARY_SQL = """WITH c AS (SELECT DISTINCT * FROM call_logs)
SELECT AgentName AS agent, count(*) AS calls, count(*) FILTER (WHERE ConnectedDuration > 0) AS connected,
  CAST(coalesce(sum(ConnectedDuration) FILTER (WHERE ConnectedDuration > 0), 0) AS DOUBLE) AS talk_seconds,
  count(*) FILTER (WHERE lower(CallType) = 'outbound') AS outbound
FROM c GROUP BY 1"""

CASE_CALLBACK_SLA_SQL = f"""WITH m AS (
  SELECT Priority, (epoch_us(X1st_Callback_Time) - epoch_us(CreatedDate)) / 60000000.0 AS minutes,
    row_number() OVER (PARTITION BY Priority ORDER BY (epoch_us(X1st_Callback_Time) - epoch_us(CreatedDate))) AS pos,
    count(*) OVER (PARTITION BY Priority) AS n
  FROM cases WHERE X1st_Callback_Time IS NOT NULL
),
med AS (SELECT Priority, minutes FROM m WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT c.Priority AS priority, count(*) AS cases, count(c.X1st_Callback_Time) AS called_back,
  count(c.X1st_Callback_Completed_At) AS completed,
  (SELECT minutes FROM med WHERE med.Priority IS NOT DISTINCT FROM c.Priority) AS median_minutes,
  count(*) FILTER (WHERE {_STAT}) AS stat_cases
FROM cases c GROUP BY c.Priority"""

CASE_VOLUME_BY_MONTH_SQL = f"""SELECT CAST(date_trunc('month', timezone('UTC', CreatedDate)) AS DATE) AS month,
  Type_of_Scan AS scan_type, count(*) AS cases, count(*) FILTER (WHERE {_STAT}) AS stat_cases,
  count(ClosedDate) AS closed
FROM cases GROUP BY 1, 2"""
