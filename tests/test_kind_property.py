"""The touch-kind rule in Spark equals a plain Python statement of the same rule on generated tasks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crmscope.functions.kinds import (
    CALL_PREFIXES,
    CALL_WORDS,
    DEMO_WORDS,
    EMAIL_PREFIXES,
    EVENT_WORDS,
    SMS_PREFIXES,
    VISIT_PREFIXES,
    with_task_kind,
)

WORDS = list(CALL_PREFIXES + EMAIL_PREFIXES + SMS_PREFIXES + VISIT_PREFIXES + CALL_WORDS + DEMO_WORDS + EVENT_WORDS)
WORDS += ["follow up", "quote", "renewal", "Ｃall", "  ", "meeting", "demo", "n/a"]


def python_kind(subject, task_type, seconds, call_type, recording) -> str:
    s = subject.lower().lstrip(" ") if subject is not None else None
    y = task_type.lower() if task_type is not None else None
    if (y == "call" or (seconds is not None and seconds > 0) or (call_type not in (None, ""))
            or (recording not in (None, "")) or (s is not None and (s.startswith(CALL_PREFIXES)
                                                                    or any(w in s for w in CALL_WORDS)))):
        return "Call"
    if y == "email" or (s is not None and s.startswith(EMAIL_PREFIXES)):
        return "Email"
    if s is not None and s.startswith(SMS_PREFIXES):
        return "SMS"
    if s is not None and s.startswith(VISIT_PREFIXES):
        return "Visit"
    if s is not None and any(w in s for w in DEMO_WORDS):
        return "Demo"
    if s is not None and any(w in s for w in EVENT_WORDS):
        return "Event"
    return "Activity"


def _case(text: str, upper: bool) -> str:
    return text.upper() if upper else text


subjects = st.one_of(
    st.none(),
    st.builds(lambda pad, w, upper, tail: " " * pad + _case(w, upper) + tail,
              st.integers(0, 3), st.sampled_from(WORDS), st.booleans(), st.sampled_from(["", " call", " x", ":", "re"])),
    st.text(alphabet="abcdeilmnoprstvwx :-", max_size=12),
)
tasks = st.tuples(
    subjects,
    st.sampled_from([None, "", "Call", "call", "Email", "Other"]),
    st.sampled_from([None, 0.0, 12.0]),
    st.sampled_from([None, "", "outbound"]),
    st.sampled_from([None, "", "https://rec.example/1"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(tasks, min_size=50, max_size=120))
def test_kind_rule_matches_plain_statement(spark, rows):
    schema = ("Subject string, Type string, CallDurationInSeconds double, CallType string, "
              "Dialpad_Call_Recording_URL string")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, " + schema)
    got = {r["i"]: r["kind"] for r in with_task_kind(df).select("i", "kind").collect()}
    for i, r in enumerate(rows):
        assert got[i] == python_kind(*r), r
