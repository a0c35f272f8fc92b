"""Touch-kind classification of logged tasks.

A task is a call, e-mail, SMS, visit, demo, event or plain activity. The rule
looks at the task type, call signals and the subject's opening words; rules are
tried in order and the first that holds wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import any_of, col, non_empty

# Subject openings (lower case) that mark each kind.
CALL_PREFIXES = ("call", "phone", "vm ", "voicemail", "returning vm", "left vm", "missed call", "outbound", "inbound")
EMAIL_PREFIXES = ("email", "re:", "fw:", "fwd:", "sent email", "re ", "fw ", "fwd ", "e-mail")
SMS_PREFIXES = ("sms", "text:", "text message", "txt")
VISIT_PREFIXES = (
    "visit", "in-person", "stopped by", "drop in", "drop-in", "drop off", "drop-off", "dropped off",
)
# Words anywhere in the subject that mark a call, a demo or an event.
CALL_WORDS = ("dialpad",)
DEMO_WORDS = ("demo", "training")
EVENT_WORDS = ("meet",)

KINDS = ("Activity", "Call", "SMS", "Email", "Demo", "Event", "Visit", "Case")


def _starts(s: Column, prefixes: tuple[str, ...]) -> Column:
    return any_of([s.startswith(p) for p in prefixes])


def _contains(s: Column, words: tuple[str, ...]) -> Column:
    return any_of([s.contains(w) for w in words])


def kind_from_normalized(
    s: Column, y: Column, seconds: Column, call_type: Column, recording: Column
) -> Column:
    """Kind rule over a subject already lower-cased and left-trimmed (``s``) and a lower-cased type (``y``)."""

    def hold(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    is_call = any_of(
        [
            hold(y == "call"),
            hold((seconds > 0) & ~F.isnan(seconds)),
            non_empty(call_type),
            non_empty(recording),
            hold(_starts(s, CALL_PREFIXES)),
            hold(_contains(s, CALL_WORDS)),
        ]
    )
    is_email = hold(y == "email") | hold(_starts(s, EMAIL_PREFIXES))
    return (
        F.when(is_call, F.lit("Call"))
        .when(is_email, F.lit("Email"))
        .when(hold(_starts(s, SMS_PREFIXES)), F.lit("SMS"))
        .when(hold(_starts(s, VISIT_PREFIXES)), F.lit("Visit"))
        .when(hold(_contains(s, DEMO_WORDS)), F.lit("Demo"))
        .when(hold(_contains(s, EVENT_WORDS)), F.lit("Event"))
        .otherwise(F.lit("Activity"))
    )


def task_kind(
    subject: str | Column = "Subject",
    task_type: str | Column = "Type",
    seconds: str | Column = "CallDurationInSeconds",
    call_type: str | Column = "CallType",
    recording: str | Column = "Dialpad_Call_Recording_URL",
) -> Column:
    """Kind of a logged task as one expression; a NULL subject or type matches no rule."""
    return kind_from_normalized(
        F.ltrim(F.lower(col(subject))), F.lower(col(task_type)), col(seconds), col(call_type), col(recording)
    )


def with_task_kind(tasks: DataFrame, out: str = "kind") -> DataFrame:
    """Add the kind column, normalising the subject once per row.

    The subject is lower-cased and trimmed in its own projection; Spark keeps
    that projection (the value is used many times), so the prefix tests read
    one prepared string instead of re-lowering the subject for every test.
    """
    staged = tasks.withColumn("_kind_s", F.ltrim(F.lower(F.col("Subject")))).withColumn(
        "_kind_y", F.lower(F.col("Type"))
    )
    return staged.withColumn(
        out,
        kind_from_normalized(
            F.col("_kind_s"), F.col("_kind_y"), F.col("CallDurationInSeconds"), F.col("CallType"),
            F.col("Dialpad_Call_Recording_URL"),
        ),
    ).drop("_kind_s", "_kind_y")
