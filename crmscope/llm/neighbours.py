"""Nearest neighbours by largest inner product, over a kd-tree of stable projections.

Vectors are projected to a few dimensions with Gaussian weights. For two vectors
at distance r, their squared projected distance over r squared follows a
chi-square distribution, whatever the data. One kd-tree, fitted on a sample, cuts
all projected vectors into cells. Each query first searches its nearest cell, and
then only those others where the chi-square test still expects a better vector.
Within a cell it goes through smaller leaves in order of projected distance, and
stops by the same test.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from crmscope.plans.storage import store

LEAF = 256  # vectors in a leaf of the tree inside a task
CELL = 2_048  # vectors that a cell of the common tree should hold
SAMPLE, LEVELS = 32_768, 11  # vectors that the common tree is fitted on, and how often it may halve them
TASK_VECTORS, TASK_QUERIES = 16_384, 16_384  # about as many vectors and queries as meet in one task


def chi_square_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(p) * part ** 0.5) ** 3


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) as doubles, each repeated row once.

    Rows without an id and vectors that are null, empty, zero or hold null or non-finite components
    are left out.
    """
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(vector_id).isNotNull() & v.isNotNull() & fine).select(
        F.col(vector_id).cast("long").alias("vec_id"), v.cast("array<double>").alias("vector")).distinct()


class Projection:
    """Random projection that turns large inner products into small distances.

    Each vector gets one more component that lifts it to the largest norm, so that distance to a query
    (whose added component is 0) falls as the product grows.
    """

    def __init__(self, dimensions: int, largest: float, to: int, seed: int):
        self.largest = largest
        self.weights = np.random.default_rng(seed).standard_normal((dimensions + 1, to))

    def vectors(self, x: np.ndarray) -> np.ndarray:
        lift = np.sqrt(np.maximum(self.largest ** 2 - (x * x).sum(axis=1), 0))
        return x @ self.weights[:-1] + lift[:, None] * self.weights[-1]

    def queries(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[:-1]


class Cells:
    """A kd-tree over projected vectors: the widest dimension is halved at each of its levels."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.dimensions, self.cuts = np.zeros(2 ** levels - 1, dtype=int), np.zeros(2 ** levels - 1)
        held = [sample]  # the two halves of node i are nodes 2i + 1 and 2i + 2
        for node in range(len(self.cuts)):
            points = held[node]
            if len(points):
                self.dimensions[node] = np.ptp(points, axis=0).argmax()
                self.cuts[node] = np.median(points[:, self.dimensions[node]])
            above = points[:, self.dimensions[node]] > self.cuts[node]
            held += [points[~above], points[above]]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), dtype=int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dimensions[node]] > self.cuts[node])
        return node - len(self.cuts)


def gaps(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each place to each box, given by its lowest and highest corner."""
    out = np.zeros((len(places), len(low)))
    for place, lo, hi in zip(places.T, low.T, high.T):
        out += np.maximum(np.maximum(lo - place[:, None], place[:, None] - hi), 0) ** 2
    return out


def kd_cells(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers by leaf: the widest dimension is halved until no leaf holds more than ``most``."""
    open_cells, leaves = [np.arange(len(points))], []
    while open_cells:
        rows = open_cells.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = np.argpartition(points[rows, widest], len(rows) // 2)
        open_cells += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search(vectors: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int, projection: Projection,
           confidence: float) -> tuple[np.ndarray, int]:
    """Row numbers of the k best vectors of each query, -1 where fewer reach its floor, and the products computed.

    All queries advance together, each through its own order of leaves, and drop out when the
    chi-square test says that a vector better than their k-th would have been in a nearer leaf.
    """
    points, places = projection.vectors(vectors), projection.queries(queries)
    leaves = kd_cells(points, LEAF)
    away = gaps(places, np.array([points[rows].min(axis=0) for rows in leaves]),
                np.array([points[rows].max(axis=0) for rows in leaves]))
    order = away.argsort(axis=1)
    norms = (queries * queries).sum(axis=1) + projection.largest ** 2
    limit = chi_square_quantile(confidence, points.shape[1])
    best = np.repeat(floors[:, None], k, axis=1)
    found = np.full((len(queries), k), -1)
    active, computed = np.arange(len(queries)), 0
    for step in range(len(leaves)):
        distance = norms[active] - 2 * best[active].min(axis=1)
        active = active[away[active, order[active, step]] <= limit * distance]
        if not len(active):
            break
        for leaf in np.unique(order[active, step]):
            asking, rows = active[order[active, step] == leaf], leaves[leaf]
            computed += len(asking) * len(rows)
            products = np.hstack([best[asking], queries[asking] @ vectors[rows].T])
            names = np.hstack([found[asking], np.broadcast_to(rows, (len(asking), len(rows)))])
            top = np.argpartition(-products, k - 1, axis=1)[:, :k]
            best[asking] = np.take_along_axis(products, top, axis=1)
            found[asking] = np.take_along_axis(names, top, axis=1)
    return found, computed


def located(distinct: DataFrame, n: int, projection: Projection) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """``distinct`` with each vector's cell; the cells that hold any, and the corners of their boxes.

    The tree is fitted on a sample chosen by hash. All vectors then get a cell, and the boxes cover all of them.
    """
    levels = min(max(math.ceil(math.log2(max(n, 1) / CELL)), 0), LEVELS)
    part = max(n // SAMPLE, 1)
    sample = distinct.where(F.pmod(F.xxhash64("name"), F.lit(part)) == 0).select("vector").toPandas() if levels else []
    points = projection.vectors(np.stack(sample["vector"])) if len(sample) else np.zeros((0, projection.weights.shape[1]))
    tree = Cells(points, levels)

    @F.pandas_udf("cell int, point array<double>")
    def locate(vectors: pd.Series) -> pd.DataFrame:
        points = projection.vectors(np.stack(vectors))
        return pd.DataFrame({"cell": tree.of(points), "point": list(points)})

    placed = store(distinct.withColumn("place_", locate("vector")).select("*", "place_.*").drop("place_"), "vector_cells")
    corners = [F.array(*[side(F.get("point", F.lit(i))) for i in range(points.shape[1])]) for side in (F.min, F.max)]
    boxes = placed.groupBy("cell").agg(corners[0].alias("low"), corners[1].alias("high")).orderBy("cell").collect()
    return (placed.drop("point"), np.array([b["cell"] for b in boxes], dtype=int),
            *(np.array([b[side] for b in boxes]).reshape(len(boxes), points.shape[1]) for side in ("low", "high")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, projected: int = 12, confidence: float = 0.98,
            seed: int = 7, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables hold an id and an array of numbers. Nearest first, ties to the smaller id; a query never
    finds its own id. ``confidence`` is the chance with which each true neighbour is found. Equal vectors
    are searched once and carry their k + 1 smallest ids, which is all that k places can show. Unusable
    vectors take no part (see ``usable``), nor do those of another length than most.

    Vectors are shuffled to their cells twice, however many there are; only where more queries ask for a
    cell than fit in a task are its vectors sent again, once for each further ``TASK_QUERIES`` of them.
    """
    found = candidates(vectors, queries, k, projected, confidence, seed, vector_id, vector)
    return ranked(found.where("ids is not null"), k)


def candidates(vectors: DataFrame, queries: DataFrame, k: int, projected: int, confidence: float, seed: int,
               vector_id: str, vector: str) -> DataFrame:
    """(query_id, ids, score, computed) of what the searches of all cells found.

    Rows without ids tell how many products a task has computed.
    """
    rows = usable(vectors, vector_id, vector)
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = store(
        rows.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1).groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("name", F.xxhash64("vector")),
        "distinct_vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usual = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("largest"))
    length, n, largest = usual.orderBy(F.desc("n"), F.desc("length")).first() or (1, 0, 0.0)
    projection = Projection(length, largest, projected, seed)
    placed, cells, low, high = located(distinct.where(F.size("vector") == length), n, projection)
    limit = chi_square_quantile(confidence, projected)

    def layout(asked: DataFrame) -> DataFrame:
        """Into how many parts each cell's vectors and queries are dealt; one row per cell."""
        def dealt(rows: DataFrame, most: int, name: str) -> DataFrame:
            return rows.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

        return F.broadcast(dealt(placed, TASK_VECTORS, "parts").join(dealt(asked, TASK_QUERIES, "blocks"), "cell"))

    def meet(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            nothing = np.array([], dtype=int)
            return pd.DataFrame({"query_id": nothing, "ids": nothing.astype(object), "score": nothing * 1.0, "computed": nothing})
        x, y = np.stack(held["vector"]), np.stack(asking["vector"])
        found, computed = search(x, y, asking["floor"].to_numpy(), k + 1, projection, confidence)
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        # One plain sum per pair: equal vectors get equal scores wherever they lie.
        score = (x[row] * y[query]).sum(axis=1)
        out = pd.DataFrame({"query_id": asking["query_id"].to_numpy()[query], "ids": held["ids"].to_numpy()[row],
                            "score": score, "computed": 0})
        return pd.concat([out, pd.DataFrame({"query_id": [0], "ids": [None], "score": [0.0], "computed": [computed]})])

    def visit(asked: DataFrame) -> DataFrame:
        """Search the cells that each of (query_id, vector, floor, cells) names."""
        asked = asked.withColumn("cell", F.explode("cells")).drop("cells")
        dealt = layout(asked)
        block, part = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "parts"))
        left = placed.join(dealt, "cell").select(
            "cell", F.pmod("name", "parts").cast("int").alias("part"), block.alias("block"), "vector", "ids")
        right = asked.join(dealt, "cell").select(
            "cell", part.alias("part"), F.pmod(F.xxhash64("query_id"), "blocks").cast("int").alias("block"),
            "vector", "query_id", "floor")
        keys = ["cell", "part", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            meet, "query_id long, ids array<long>, score double, computed long")

    @F.pandas_udf("array<int>")
    def first_cell(vectors: pd.Series) -> pd.Series:
        places = projection.queries(np.stack(vectors))
        nearest = [gaps(p, low, high).argmin(axis=1) for p in np.array_split(places, len(places) // 1024 + 1)]
        return pd.Series(list(cells[np.concatenate(nearest)][:, None]))

    @F.pandas_udf("array<int>")
    def other_cells(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        x, floor, out = np.stack(vectors), floors.to_numpy(), []
        reach = limit * ((x * x).sum(axis=1) + projection.largest ** 2 - 2 * floor)
        for rows in np.array_split(np.arange(len(x)), len(x) // 1024 + 1):
            away = gaps(projection.queries(x[rows]), low, high)
            open_cells = away <= reach[rows, None]
            open_cells[np.arange(len(rows)), away.argmin(axis=1)] = False  # searched already
            out += [cells[wanted] for wanted in open_cells]
        return pd.Series(out)

    asked = usable(queries, vector_id, vector).where(F.size("vector") == length).select(
        F.col("vec_id").alias("query_id"), "vector", F.lit(float("-inf")).alias("floor"))
    if not len(cells):
        return asked.where(F.lit(False)).select(
            "query_id", F.array("query_id").alias("ids"), F.col("floor").alias("score"), F.lit(0).alias("computed"))
    asked = store(asked.withColumn("cells", first_cell("vector")), "vector_queries")
    first = store(visit(asked), "near_vectors")
    # What is no better than the k + 1 vectors found so far can't be among the k nearest others. A hair less keeps ties.
    kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k))
    floors = first.where("ids is not null").groupBy("query_id").agg((kth - F.abs(kth) * 1e-9 - 1e-300).alias("reached"))
    again = asked.join(floors, "query_id", "left").select("query_id", "vector", F.coalesce("reached", "floor").alias("floor"))
    again = store(again.withColumn("cells", other_cells("vector", "floor")), "vector_queries")
    return first.unionByName(visit(again))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best ids of each query from (query_id, ids, score)."""
    groups = Window.partitionBy("query_id").orderBy(F.desc("score"), F.element_at("ids", 1))
    ids = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("nth", F.row_number().over(groups)).where(F.col("nth") <= k + 1)
        .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ids)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
