"""Finding account ids inside related-ids text by window equi-join equals a plain substring test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crmscope.functions.columns import ascii_lower
from crmscope.operators import touches

# Made-up account ids in the export's 18-character form.
IDS = ["001Hqv8QS7UOy65IMD", "001Hqv8QS7UOyVKIM1", "001Hqv8QS7UOyrcIMT"]


def ascii_fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


pieces = st.one_of(
    st.sampled_from(IDS),
    st.sampled_from(IDS).map(str.lower),
    st.sampled_from(IDS).map(str.upper),
    st.sampled_from(IDS).map(lambda i: f"[{i[:15]}]"),
    # A look-alike: the Kelvin sign folds to "k" in Unicode but not in ASCII case folding.
    st.sampled_from(IDS).map(lambda i: i.replace("K", "\u212a")),
    st.sampled_from([";", ", ", " ", "x", "ab1", "é"]),
)
texts = st.lists(st.lists(pieces, max_size=6).map("".join), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_windows_equal_substring_match(spark, rows):
    calls = spark.createDataFrame([(f"c{i}", t) for i, t in enumerate(rows)], "call_id string, RelatedObjectIds string")
    keys = spark.createDataFrame([(i,) for i in IDS], "account_id string").select(
        "account_id", ascii_lower("account_id").alias("key")
    )
    got = {(r["call_id"], r["account_id"]) for r in touches.related_id_windows(calls, "call_id", ["call_id"]).join(
        keys, "key").select("call_id", "account_id").distinct().collect()}
    want = {(f"c{i}", a) for i, t in enumerate(rows) for a in IDS if ascii_fold(a) in ascii_fold(t)}
    assert got == want
