"""Near-duplicates: fingerprints by definition, groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from crmscope.llm import simhash
from crmscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    words = (text or "").lower().split() if (text or "").isascii() else (text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n\t", "One", "one TWO", "a b c", "a b c d a b c d e", "x " * 5000):
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_bit_sliced_links_connect_what_plain_distances_connect():
    rng = random.Random(3)
    base = rng.getrandbits(64)
    prints = {base}
    while len(prints) < 300:
        value = rng.choice(sorted(prints)) if rng.random() < 0.7 else base ^ rng.getrandbits(16)
        prints.add(value ^ 1 << rng.randrange(16) ^ 1 << rng.randrange(16))
    links = simhash.links_within(np.array(sorted(prints), dtype=np.uint64), 2)
    assert groups(prints, links) == groups(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = groups({n for link in links for n in link}, links)
    assert {r["node"]: r["root"] for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_a_comparison_of_all_pairs(spark):
    # Texts made up for the test: long ones that differ in a word or two, copies, and rows without words.
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(6)]
    texts += [t + " end" for t in texts] + texts[:3] + [None, "", "word"]
    rows = [(i, t, "old", "old") for i, t in enumerate(texts, 10)] + [(None, texts[0], "old", "old"), (10, texts[0], "old", "old")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    prints = {i: r["fingerprint"] & (1 << 64) - 1 for i, r in found.items()}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == groups(prints, links)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_groups_with_one_smallest_id_stay_apart(spark):
    # Texts made up for the test: two unrelated ones share id 1, and each has a copy.
    one, other = "plain words about a quiet harbour town", "seven engines were tested in the cold hall"
    docs = spark.createDataFrame([(1, one), (2, one), (1, other), (3, other)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == [(1, one), (1, other)]
