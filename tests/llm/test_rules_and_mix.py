"""Quality rules and source mixing against plain Python."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from crmscope.llm import mixing, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    words = re.findall(WORD, text or "")
    places, repeated, seen, copies = {}, set(), set(), 0
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    for starts in places.values():
        if len(starts) > 1:
            repeated |= {i + k for i in starts for k in range(8)}
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            copies += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(repeated))


def test_statistics_and_verdicts(spark):
    # Texts made up for the test: prose, one with symbols after each word, repeated passages, odd rows.
    rng = random.Random(2)
    prose = [" ".join("".join(rng.choices("etaoinsr", k=5)) for _ in range(200)) for _ in range(60)]
    noisy = [t.replace(" ", "### ") for t in prose[:6]]
    repeated = ["\n".join([t[:300]] * 3 + [t]) for t in prose[:4]]
    texts = prose + noisy + repeated + [None, "", "\n \n", "a b c d e f g h " * 4, "é\x85ü x"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, kept string")
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][s] for s in quality_rules.STATS[:5]) == plain_statistics(text)
    assert all(rows[i]["kept"] for i in range(len(prose)))
    assert not any(rows[i]["kept"] for i in range(len(prose), len(prose) + len(noisy)))
    assert quality_rules.good_documents(docs).columns == docs.columns
    assert quality_rules.judge(docs.where(F.lit(False))).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 300), rng.choice(["a", "b", "c", "d", None])) for i in range(400)]
    rows += [(1000 + i, "same text here", "e") for i in range(300)] + [(2000, None, "f"), (2001, "", None), (None, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_copies(docs).collect()
    assert len(mix) == len(rows) and {r["copies"] for r in mix} <= {0, 1, 2}
    total = sum(r["size"] for r in mix)
    by_source = {r["source"]: (r["source_size"], r["target"]) for r in mix}
    assert abs(sum(t for _, t in by_source.values()) - 1.5 * total) < 1e-6 * total
    for source, (size, target) in by_source.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in mix if r["source"] == source) - target) <= 3 + 0.001 * total
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix_copies(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in mix}
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in mix)
    assert mixing.mix_copies(docs.where(F.lit(False))).count() == 0


def test_mix_leaves_all_columns_alone(spark):
    names = ("size", "copy", "part", "lot", "prior", "each", "source_key", "target", "copies", "source_size", "row_", "more")
    rows = [(i, "some words " * (i % 9), "ab"[i % 2], *(f"{n} {i}" for n in names)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    found = [tuple(r) for r in mix.collect()]
    assert set(found) <= set(rows) and len(found) > 60
    assert mixing.mix_copies(docs).columns[-4:] == ["size", "source_size", "target", "copies"]


def test_targets_follow_the_weights(spark):
    sizes = {"a": 100, "b": 100, "c": 1000, "d": 10, None: 2000}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weights, limit, left = dict(zip(sizes, (5, 2, 1, 5, 2))), {s: 2 * n for s, n in sizes.items()}, 1.5 * sum(sizes.values())
    expected, sharing = {}, dict(weights)
    while sharing:  # whoever is above its limit stops there, and the others share what is left
        level = left / sum(sharing.values())
        full = [s for s in sharing if level * weights[s] > limit[s]]
        for s in full or list(sharing):
            expected[s] = limit[s] if full else level * weights[s]
            left -= expected[s]
            del sharing[s]
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 1.5, 2).collect()}
    assert found.keys() == expected.keys() and all(abs(found[s] - expected[s]) < 1e-6 for s in expected)


def test_chances_of_each_rule_add_up(spark):
    rng = random.Random(9)
    rules = list(quality_rules.votes())
    rows = [tuple(rng.choice([-1, 0, 1, 1, 1]) if i % 5 else -1 for _ in rules) for i in range(500)]
    voted = spark.createDataFrame(rows, ", ".join(f"{r} int" for r in rules))
    model = quality_rules.estimate(voted)
    assert all(abs(sum(chances.values()) - 1) < 1e-9 for pair in model.chances.values() for chances in pair)
    for row in voted.withColumn("found", quality_rules.posterior(model)).limit(50).collect():
        good, bad = model.good, 1 - model.good
        for rule in rules:
            good *= model.chances[rule][0][row[rule]]
            bad *= model.chances[rule][1][row[rule]]
        assert abs(row["found"] - good / (good + bad)) < 1e-9


def test_tilts_equal_those_of_a_plain_solver(spark):
    rng = random.Random(6)
    groups = {(s, rng.choice([0.3, 1.0, 2.5]), size): rng.randrange(1, 9)
              for s in "abcd" for size in (0, 1, 2, 7, 30, 200, 900, 20_000)}
    shares = {"a": 0.1, "b": 0.9, "c": 1.7, "d": 2.0}  # of the words of each source; d is taken whole, twice
    words = {s: sum(size * n for (source, _, size), n in groups.items() if source == s) for s in shares}

    def taken(source, tilt):
        return sum(n * size * min(2.0, prior * math.exp(min(tilt * size, 700.0)))
                   for (s, prior, size), n in groups.items() if s == source)

    sizes = spark.createDataFrame([(*key, n) for key, n in groups.items()], "source_key string, prior double, size long, n long")
    targets = spark.createDataFrame([(s, share * words[s]) for s, share in shares.items()], "source_key string, target double")
    found = {r["source_key"]: r["tilt"] for r in mixing.balance(sizes, targets, 2).collect()}
    for source, share in shares.items():
        assert abs(taken(source, found[source]) - share * words[source]) <= 1e-6 * words[source]
        if share < 2:
            low, high = -10.0, 10.0
            for _ in range(200):
                middle = (low + high) / 2
                low, high = (low, middle) if taken(source, middle) > share * words[source] else (middle, high)
            assert abs(found[source] - low) <= 1e-6 * abs(low) + 1e-11


def test_prior_rates_steer_the_mix(spark):
    rows = [(i, "w " * (i % 50), "ab"[i % 2], 0.2 + i % 7) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    mix = mixing.mix_copies(docs, prior="liked").collect()
    assert len(mix) == len(rows) and {r["copies"] for r in mix} <= {0, 1, 2}
    for source in "ab":
        own = [r for r in mix if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 1
        liked, others = ([r["copies"] for r in own if (r["liked"] > 1) == kind] for kind in (True, False))
        assert sum(liked) / len(liked) > sum(others) / len(others)
