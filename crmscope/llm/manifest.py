"""A Merkle manifest: one digest for a whole table, and for each row a short proof that it belongs to it.

Rows are leaves of a tree per group, ordered by key. On each level a node is
joined with its siblings by their computed places, and the first of each run of
siblings emits the parent. The groups' own roots are the leaves of a last tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crmscope.plans.storage import store

LEVEL = "struct<left:string,right:string>"


def digest(*values: Column) -> Column:
    """SHA-256 in lowercase hex of values with their lengths, so that no two rows read alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with place, from 0 within each tree in the given order, and size, the rows of the tree.

    Rows are sorted over all tasks; only the number of rows that each task has of a tree is summed up.
    """
    keys = [tree, *order]
    numbered = store(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("nth", F.monotonically_increasing_id()).withColumn("part", F.shiftright("nth", 33)), "manifest_order")
    parts = numbered.groupBy(tree, "part").agg(F.min("nth").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy(tree)
    earlier = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(of_tree).alias("size"))
    return numbered.join(parts, [tree, "part"]).withColumn("place", F.col("nth") + F.col("shift")).drop(
        "part", "nth", "shift")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of nodes (tree, place, size, node), where size counts a tree's nodes on their level.

    The first node of each run looks for its siblings at the following places; those that exist join it
    as its children, in order. A tree of one node is complete and has no next level.
    """
    growing = nodes.where("size > 1")
    wanted = growing.where(F.col("place") % fanout == 0).select(
        "tree", F.expr(f"place div {fanout}").alias("parent"), "size",
        F.explode(F.sequence("place", F.least(F.col("place") + fanout, F.col("size")) - 1)).alias("place"))
    children = wanted.join(growing.select("tree", "place", "node"), ["tree", "place"]).groupBy("tree", "parent").agg(
        F.first("size").alias("below"), F.array_sort(F.collect_list(F.struct("place", "node"))).alias("children"))
    return children.select(
        "tree", F.col("parent").alias("place"), F.expr(f"(below + {fanout} - 1) div {fanout}").alias("size"),
        F.col("children.node").alias("children")).withColumn("node", F.sha2(F.concat_ws("", "children"), 256))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above the leaves, lowest first, each stored."""
    levels = []
    nodes = leaves
    while not nodes.where("size > 1").isEmpty():
        nodes = store(_parents(nodes, fanout), "manifest_level")
        levels.append(nodes)
    return levels


def _beside(children: str, slot: Column) -> Column:
    """A child's siblings, left and right of it, as one level of its proof."""
    return F.struct(F.concat_ws("", F.slice(children, F.lit(1), slot)).alias("left"),
                    F.concat_ws("", F.slice(children, slot + 2, F.size(children))).alias("right"))


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their trees' columns of ``tops`` and proof, which ends with the proof found there.

    Goes down from the tops: each parent hands on its own proof, with the siblings of the child put first.
    """
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for i, level in reversed(list(enumerate(levels))):
        # A tree's topmost node gets its proof from the tops, all others from the level above.
        parents = level.join(above, ["tree", "place"])
        below = parents.select("tree", "place", "children", "proof", *carried)
        if i == 0:
            paths = below
            break
        handed = below.select("tree", F.posexplode("children").alias("slot", "node"), "place", "children", "proof", *carried)
        above = handed.select(
            "tree", (F.col("place") * fanout + F.col("slot")).alias("place"),
            F.concat(F.array(_beside("children", F.col("slot"))), "proof").alias("proof"), *carried
        ).unionByName(tops.join(levels[i - 1].where("size = 1").select("tree", "place"), "tree"))
    else:
        return leaves.join(tops, "tree")
    slot = (F.col("place") % fanout).cast("int")
    joined = leaves.withColumn("parent", F.expr(f"place div {fanout}")).where("size > 1").join(
        paths.withColumnRenamed("place", "parent"), ["tree", "parent"])
    deep = joined.withColumn("proof", F.concat(F.array(_beside("children", slot)), "proof")).drop("children", "parent")
    return deep.unionByName(leaves.where("size = 1").join(tops, "tree"))


def with_proofs(rows: DataFrame, leaf: str, group: str, key: str, fanout: int = 8) -> DataFrame:
    """``rows`` with subroot (the digest of the row's group), root (that of the table) and proof.

    ``leaf`` names the column with each row's digest. Within a group leaves ascend by ``key``, null first,
    rows of one key by digest; every ``fanout`` consecutive nodes have one parent, the digest of theirs, until one
    node is left. The groups' nodes, null first, are joined to the root likewise. proof lists, from the
    leaf up, what stands left and right of the row's own node: see ``folded``. Equal rows get places
    side by side, so it does not matter which gets which. An empty table gives an empty result. Columns
    of the result's names are replaced.
    """
    own = ("subroot", "root", "proof")
    given = [c for c in rows.columns if c not in own]
    packed = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*given).alias("row_"))
    leaves = store(_numbered(packed, "tree", "key", "node"), "manifest_leaves")
    levels = _levels(leaves.select("tree", "place", "size", "node"), fanout)
    complete = [level.where("size = 1").select("tree", "node") for level in (leaves, *levels)]
    subroots = complete[0]
    for found in complete[1:]:
        subroots = subroots.union(found)
    groups = store(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), "tree", "group"),
                   "manifest_groups")
    above = _levels(groups, fanout)
    root = (above[-1] if above else groups).select("tree", F.col("node").alias("root"), F.array().cast(f"array<{LEVEL}>").alias("proof"))
    tops = store(_proofs(groups, above, root, fanout).select(
        F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "proof"), "manifest_tops")
    return _proofs(leaves, levels, tops, fanout).select("row_.*", *own)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof. It equals the manifest's root if the row is unaltered."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
