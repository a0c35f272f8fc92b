"""Texts that share most of their word n-grams: an exact join on the Jaccard similarity of shingle sets.

Every set is indexed under its rarest shingles, as many as it takes for two
similar sets to meet in a list. Lists are read with two kinds of skipping. By
position: an entry says how far its shingle stands from the front, and so how
large a partner can be at most; blocks of entries that can't reach each other
are never opened. By relation: the sets of a list are first compared with its
foremost one, and those found similar share its answers from then on. They are
not compared with each other, and what they have in common with other sets is
bounded by what their like has in common with those. Sets too far apart by
short parity bitmaps are not compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from crmscope.llm.batches import portions, split
from crmscope.llm.components import connected_components
from crmscope.plans.storage import store

HASH_SEED = 42
BUCKETS = 1 << 18  # counters that tell frequent shingles from rare ones, however many there are
MOST_SENT = 2_000_000  # pairs of numbers that every executor may be sent, 16 bytes each


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's word n-grams, ascending; A-Z lower-cased.

    A text of fewer words is one n-gram, and one without words has none. An n-gram's hash is a sum of
    its words' hashes, each times an odd number that belongs to its position.
    """
    factors = np.fromiter((xxhash.xxh64_intdigest(str(i), HASH_SEED) | 1 for i in range(2 * words)), np.uint64)
    for part in portions(texts):
        found, row, starts = split(pc.ascii_lower(part))
        spelled = pc.dictionary_encode(found)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in spelled.dictionary.to_pylist()), np.uint64)
        hashes = hashes[spelled.indices.to_numpy()]
        grams = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            grams += factors[i] * hashes[i:i + len(grams)]
        grams = grams.view(np.int64)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start >= words:
                held = np.sort(grams[start:end - words + 1])
                yield held[np.r_[True, held[1:] != held[:-1]]]
            elif end > start:
                n = end - start
                yield np.append(factors[:n] * hashes[start:end], factors[words + n]).sum(keepdims=True).view(np.int64)
            else:
                yield np.empty(0, np.int64)


def parity(grams: np.ndarray) -> bytes:
    """A bit for each hash value modulo the number of bits: whether the set holds an odd number of them."""
    bits = max(1 << len(grams).bit_length(), 64)
    return np.packbits(np.bincount(grams & (bits - 1), minlength=bits) & 1).tobytes()


def apart(left: bytes, right: bytes) -> int:
    """How many elements stand in one of two sets only, at least, by their parities."""
    a, b = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    while len(a) != len(b):  # the longer one is folded to half its length
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _frequencies(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How often shingles occur, summed over a fixed number of buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), words):
                np.add.at(counts, grams & (BUCKETS - 1), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def _sets(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Each row's doc_id, row_hash and set: its id (equal for equal sets, null without words), size, parity, rarest."""
    frequency = _frequencies(docs, text, words)

    @F.arrow_udf("set_id long, size int, parity binary, rarest array<long>")
    def described(texts: pa.Array) -> pa.Array:
        ids, sizes, parities, rarest = [], [], [], [np.empty(0, np.int64)]
        for grams in shingle_sets(texts, words):
            ids.append(xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None)
            sizes.append(len(grams))
            parities.append(parity(grams))
            by_frequency = np.argsort(frequency[grams & (BUCKETS - 1)], kind="stable")
            rarest.append(grams[by_frequency[:len(grams) - -(-percent * len(grams) // 100) + 1]])
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum([*map(len, rarest)]), pa.int32()), pa.array(np.concatenate(rarest)))
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()),
                                           pa.array(parities, pa.binary()), listed], ["set_id", "size", "parity", "rarest"])

    return store(docs.select("doc_id", _row_hash(text), described(text).alias("set")).select("doc_id", "row_hash", "set.*"),
                 "shingle_sets")


def _row_hash(text: str) -> Column:
    return F.xxhash64("doc_id", text).alias("row_hash")


def _least_common(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many shingles two sets of these sizes share at least if they are similar."""
    return F.ceil(percent * (size_a + size_b) / (100 + percent))


def _lists(rows: DataFrame, percent: int) -> DataFrame:
    """The index: entries (gram, set_id, size, reach) of all shingles that more than one set is listed under.

    reach is the size of the largest set for which the entry's shingle can be the first one in common.
    head is the entry whose shingle stands foremost in its set.
    """
    sets = rows.where("set_id is not null").select("set_id", "size", "rarest").dropDuplicates(["set_id"])
    entries = sets.select("set_id", "size", F.posexplode("rarest").alias("place", "gram")).select(
        "gram", "set_id", "size",
        (F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent) - F.col("size")).cast("int").alias("reach"))
    in_list = Window.partitionBy("gram")
    foremost = F.max(F.struct((F.col("reach") / F.col("size")).alias("depth"), "set_id", "size", "reach")).over(in_list)
    return store(entries.withColumn("n", F.count("*").over(in_list)).withColumn("head", foremost).where("n > 1").drop("n"),
                 "shingle_lists")


def _may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose parities leave it possible that they are similar, with size_a and size_b."""
    @F.arrow_udf("int")
    def differ(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([apart(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int32())

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"),
                                       F.col("parity").alias(f"parity_{side}")), side)
    both = F.col("size_a") + F.col("size_b")
    return pairs.where(both - differ("parity_a", "parity_b") >= 2 * _least_common(F.col("size_a"), F.col("size_b"), percent)
                       ).drop("parity_a", "parity_b")


def _in_common(pairs: DataFrame, docs: DataFrame, sets: DataFrame, text: str, words: int) -> DataFrame:
    """``pairs`` (a, b) of sets with common, the number of shingles that both hold.

    Only the texts of these sets are read again, one for each set.
    """
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    rows = store(sets.join(wanted, "set_id", "left_semi").select("row_hash", "set_id"), "shingle_texts")
    if rows.count() <= MOST_SENT:  # else the texts are shuffled
        rows = F.broadcast(rows)

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([held.tobytes() for held in shingle_sets(texts, words)], pa.binary())

    @F.arrow_udf("long")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int64),
                                            assume_unique=True)) for a, b in zip(left, right)], pa.int64())

    keyed = docs.select(_row_hash(text), F.col(text).alias("text")).join(rows, "row_hash").dropDuplicates(["set_id"])
    held = store(keyed.select("set_id", grams("text").alias("grams")), "shingles_compared")
    return store(
        pairs.join(held.select(F.col("set_id").alias("a"), F.col("grams").alias("left")), "a")
        .join(held.select(F.col("set_id").alias("b"), F.col("grams").alias("right")), "b")
        .withColumn("common", shared("left", "right")).drop("left", "right"), "shingles_in_common")


def _unrelated(lists: DataFrame, related: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that meet in a list, may be similar by size and position, and are not yet related.

    Entries of related sets form a block. A block is opened only for blocks in reach of it.
    """
    entries = lists.select("gram", "set_id", "size", "reach").join(
        related.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    blocks = entries.groupBy("gram", "root").agg(
        F.min("size").alias("least"), F.max("reach").alias("reach"), F.max(F.col("reach") >= F.col("size")).alias("front"))
    # The smaller set of a pair reaches at least its own size, so one of the two blocks is a front one.
    left, right = blocks.where("front").alias("l"), blocks.alias("r")
    opened = left.join(right, F.expr("l.gram = r.gram and l.root <> r.root and l.reach >= r.least and r.reach >= l.least"))
    opened = opened.select("l.gram", F.col("l.root").alias("root"), F.col("r.root").alias("other"))
    a = entries.where("reach >= size").select("gram", "root", F.col("set_id").alias("a"), F.col("size").alias("size_a"),
                                              F.col("reach").alias("reach_a"))
    b = entries.select("gram", F.col("root").alias("other"), F.col("set_id").alias("b"), F.col("size").alias("size_b"),
                       F.col("reach").alias("reach_b"))
    met = opened.join(a, ["gram", "root"]).join(b, ["gram", "other"]).where(
        "size_a <= size_b and size_b <= reach_a and size_a <= reach_b")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _links(docs: DataFrame, lists: DataFrame, sets: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets that connect all sets which chains of similar ones connect."""
    heads = lists.where("set_id <> head.set_id and size <= head.reach and head.size <= reach").select(
        F.col("head.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    compared = _in_common(store(_may_be_similar(heads, sets, percent), "shingle_pairs"), docs, sets, text, words)
    near_heads = store(compared.where(_similar(F.col("common"), F.col("size_a"), F.col("size_b"), percent)), "shingle_links")
    related = store(connected_components(near_heads.select("a", "b")), "shingle_relations")

    pairs = _may_be_similar(_unrelated(lists, related), sets, percent)
    # Each set's like: the most similar head, or the set itself. miss and more: what only the like, or only the set, holds.
    like = near_heads.groupBy("b").agg(F.max(F.struct("common", "a", "size_a", "size_b")).alias("l")).select(
        F.col("b").alias("set_id"), F.col("l.a").alias("like"), (F.col("l.size_a") - F.col("l.common")).alias("miss"),
        (F.col("l.size_b") - F.col("l.common")).alias("more"))
    likes = sets.select("set_id").join(like, "set_id", "left").select(
        "set_id", F.coalesce("like", "set_id").alias("like"), F.coalesce("miss", F.lit(0)).alias("miss"),
        F.coalesce("more", F.lit(0)).alias("more"))
    for side in ("a", "b"):
        pairs = pairs.join(likes.select(*(F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in likes.columns)), side)
    pairs = store(pairs, "shingle_pairs")
    known = _in_common(pairs.select(F.col("like_a").alias("a"), F.col("like_b").alias("b")).distinct(), docs, sets, text, words)
    least = _least_common(F.col("size_a"), F.col("size_b"), percent)
    derived = store(
        pairs.join(known.select(F.col("a").alias("like_a"), F.col("b").alias("like_b"), "common"), ["like_a", "like_b"])
        .where(F.col("common") + F.col("more_a") + F.col("more_b") >= least)
        .select("a", "b", "size_a", "size_b", (F.col("common") - F.col("miss_a") - F.col("miss_b") >= least).alias("certain")),
        "shingle_pairs_left")
    checked = _in_common(derived.where("not certain").drop("certain"), docs, sets, text, words)
    found = checked.where(_similar(F.col("common"), F.col("size_a"), F.col("size_b"), percent))
    return near_heads.select("a", "b").union(derived.where("certain").select("a", "b")).union(found.select("a", "b"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """The group of each row: (doc_id, n_shingles, component_id).

    Two texts are linked when their shingle sets share ``percent`` of all they hold together;
    component_id is the smallest doc_id that links reach, the row's own included. Equal sets are
    compared once, however many rows have them. Null texts and texts without words have no shingles
    and are linked with nothing. Repeated rows have equal sets. A null doc_id is the smallest only where
    its group has no other. An empty table gives an empty result.
    """
    rows = _sets(docs.select("doc_id", text), text, words, percent)
    sets = store(rows.where("set_id is not null").select("set_id", "row_hash", "size", "parity").dropDuplicates(["set_id"]),
                 "distinct_shingle_sets")
    groups = connected_components(_links(docs, _lists(rows, percent), sets, text, words, percent))
    first_ids = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = first_ids.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    labels = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return rows.join(labels.select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
