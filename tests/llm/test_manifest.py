"""The Merkle manifest against a plain tree over lists, with odd rows and group sizes around the fan-out."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from crmscope.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 8])
def test_roots_and_proofs(spark, fanout):
    sizes = {"a": 1, "b": 2, "é": 7, "c": 8, "d": 9, "": 64, None: 65, "e": 130}
    rows = [(n * 7 % 1000, group, f"text {group} {n}", "old", n) for group, size in sizes.items() for n in range(size)]
    rows += [(None, "b", None, "old", 1), (None, "b", "", "old", 2), (3, "e", "again", "old", 3), (3, "e", "again", "old", 3)]
    docs = spark.createDataFrame(rows, "id int, part string, text string, root string, place int").repartition(5)
    leaves = docs.withColumn("leaf", manifest.digest(F.col("id"), F.col("text")))
    proven = manifest.with_proofs(leaves, "leaf", "part", "id", fanout)
    assert proven.columns == ["id", "part", "text", "place", "leaf", "subroot", "root", "proof"]
    found = proven.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", manifest.folded(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()
    assert sorted((str(r["id"]), str(r["part"]), str(r["text"]), r["place"]) for r in found) == sorted(
        (str(r[0]), str(r[1]), str(r[2]), r[4]) for r in rows)
    subroots = {}
    for group in sizes:
        nodes = sorted((r["id"] is not None, r["id"] or 0, r["leaf"]) for r in found if r["part"] == group)
        subroots[group] = plain_root([node for _, _, node in nodes], fanout)
    root = plain_root([subroots[g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))], fanout)
    for r in found:
        assert (r["subroot"], r["root"], r["folded"]) == (subroots[r["part"]], root, root)
        assert r["forged"] != root
    assert manifest.with_proofs(leaves.where(F.lit(False)), "leaf", "part", "id").count() == 0


def test_one_row_is_its_own_root(spark):
    row = spark.createDataFrame([("x", "g", 1)], "leaf string, part string, id int")
    found = manifest.with_proofs(row, "leaf", "part", "id").first()
    assert (found["subroot"], found["root"], found["proof"]) == ("x", "x", [])


def test_digest_tells_neighbouring_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    found = [r[0] for r in rows.select(manifest.digest(F.col("a"), F.col("b"))).collect()]
    assert found == [sha("2:ab1:c"), sha("1:a2:bc"), sha("-1:-"), sha("1:--"), sha("2:é0:")]
