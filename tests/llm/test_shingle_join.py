"""Groups of texts with similar shingle sets, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crmscope.llm import shingle_join
from tests.llm.test_fingerprints import groups


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows):
    sets = {i: plain_set(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in groups(ids, links).items()}, len(links)


def made_up_texts(rng):
    """Texts made up for the test: copies with few to many edits, cut ones, a common passage, and odd rows."""
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \n\t", "one", "One", "a b c d", "A B c d", "a b c d e", "\x85 é É", "w1 " * 400]
    for _ in range(20):
        base = rng.choices(vocabulary, k=rng.randrange(30, 160))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                where = rng.randrange(len(copy))
                copy[where:where + rng.choice([0, 1, 1, 9])] = rng.choices(vocabulary, k=rng.choice([0, 1, 1, 3]))
            texts.append(rng.choice([" ", "\n"]).join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
        texts.append(" ".join(passage + rng.choices(vocabulary, k=rng.randrange(6, 30))))
    return texts


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = list(enumerate(made_up_texts(random.Random(1)), 10))
    expected, links = plain_groups(rows)
    docs = spark.createDataFrame([(i, t, -1, "old") for i, t in rows] + [(11, "", -1, "old"), (None, "one", -1, "old")],
                                 "doc_id long, text string, size int, component_id string").repartition(4)
    found = shingle_join.similar_texts(docs).collect()
    assert len(found) == len(rows) + 2 and links > 50
    for row in found:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == expected[row["doc_id"]]
    assert shingle_join.similar_texts(docs.where(F.lit(False))).count() == 0
    assert shingle_join.similar_texts(docs.where("text is null")).count() == 1


def test_shingles_follow_their_definition():
    texts = made_up_texts(random.Random(3))
    hashes = {}
    for text, held in zip(texts, shingle_join.shingle_sets(pa.array(texts)), strict=True):
        assert len(held) == len(plain_set(text)) and (held[1:] > held[:-1]).all()
        assert hashes.setdefault(frozenset(plain_set(text)), held.tobytes()) == held.tobytes()
    assert len(set(hashes.values())) == len(hashes)


def test_parities_never_overstate_how_far_sets_are_apart():
    rng = random.Random(4)
    for _ in range(300):
        common = [rng.getrandbits(63) for _ in range(rng.randrange(1, 500))]
        left, right = (np.array(common + [rng.getrandbits(63) for _ in range(rng.randrange(300))]) for _ in range(2))
        differ = len(left) + len(right) - 2 * len(common)
        found = shingle_join.apart(shingle_join.parity(left), shingle_join.parity(right))
        assert found <= differ
