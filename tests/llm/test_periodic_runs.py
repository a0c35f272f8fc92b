"""Repeating runs against a plain search that tries every period at every place."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from crmscope.llm import periodic_runs
from crmscope.llm.batches import portions


def plain_runs(words):
    """All runs by definition: for each period, the longest stretches of words that agree that far apart."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Texts made up for the test: loops of all periods, loops within loops, overlapping ones, and odd rows."""
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "  a b a b a b a b\n", "a b a b a b a", "é\x85 é\x85 " * 9]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 80))) for _ in range(120)]
    for _ in range(60):
        part = rng.choices("abcdefgh", k=rng.randrange(1, 70))
        turns = rng.choices("abcdefgh", k=9) + part * rng.randrange(2, 7) + part[:rng.randrange(len(part))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(turns + rng.choices("abc", k=30)))
    inner = "x y x y x y x y x y z "
    return texts + [inner * 5, inner * 5 + "x y " * 10, "loop " * 3000, " ".join(map(str, range(3000)))]


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "old", "kept") for i, t in enumerate(texts)] + [(0, texts[-4], "old", "kept")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, row_ string").repartition(3)
    result = periodic_runs.with_runs(docs)
    assert result.columns == ["doc_id", "text", "row_", "runs", "collapsed"]
    found = result.collect()
    assert len(found) == len(rows) and {r["row_"] for r in found} == {"kept"}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected, row["text"]
        assert row["collapsed"] == collapsed(words, expected)
    assert periodic_runs.with_runs(docs.where(F.lit(False))).count() == 0


def test_portions_of_a_batch_give_the_same_runs():
    texts = pa.array(made_up_texts())
    whole = periodic_runs._find(texts)
    parts = list(portions(texts, 100))
    assert len(parts) > 20
    assert pa.concat_arrays([periodic_runs._find(part) for part in parts]).equals(whole)
