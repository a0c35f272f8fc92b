"""Connected components of a large link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crmscope.plans.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it reaches: (node long, root long).

    ``links`` holds (a long, b long), in any direction, repeats and self-links
    allowed. Each round hangs every node's larger neighbours below its smallest
    neighbour, then hangs what is left below the smallest again; rounds grow
    with the logarithm of the longest chain. The smallest neighbour is a
    pre-aggregated minimum joined back by key, so a node with millions of links
    is never gathered in one task. Each round is stored in the shared folder.
    An empty link table gives an empty result.
    """
    edges = store(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "component_links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        edges = store(_hang_below_smallest(_hang_larger(edges)), "component_links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _hang_below_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(smallest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return smallest.select("u", F.col("low").alias("v")).union(moved).distinct()
