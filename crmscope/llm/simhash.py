"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced form.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so texts that share most shingles get fingerprints that differ in few bits.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crmscope.llm.components import connected_components
from crmscope.plans.storage import store

SEED = 42
BYTES = 8  # of a fingerprint; whole bytes are left out of the block keys
BLOCK = 4096  # fingerprints whose bit planes are compared together
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    # How often each byte value stands at each of the eight places gives the count of every bit.
    places = hashes.view(np.uint8).reshape(n, BYTES) + np.arange(0, 256 * BYTES, 256)
    counts = np.bincount(places.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with a column fingerprint (long); a column of that name is replaced."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", prints(F.col(text)))


def links_within(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join every two distinct fingerprints of a group that chains of near ones connect.

    The group is held as bit planes: plane b is one wide integer with a bit for
    each fingerprint. One fingerprint is compared with a block of others plane
    by plane; carry-save counters hold all distances at once, and a block is
    left as soon as every distance in it exceeds the radius. Each fingerprint
    is compared once, when a chain first reaches it.
    """
    prints = np.sort(prints)
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    places = [b for b in range(64) if int(varying) >> b & 1]
    blocks = []
    for start in range(0, len(prints), BLOCK):
        part = prints[start:start + BLOCK]
        planes = [int.from_bytes(np.packbits((part >> np.uint64(b)) & np.uint64(1), bitorder="little").tobytes(),
                                 "little") for b in places]
        blocks.append([start, planes, (1 << len(part)) - 1])  # the last: members that no chain has reached
    links = []
    for root in range(len(prints)):
        block = blocks[root // BLOCK]
        if not block[2] >> root % BLOCK & 1:
            continue
        block[2] &= ~(1 << root % BLOCK)
        reached = [root]
        while reached:
            value = int(prints[reached.pop()])
            for block in blocks:
                near = _near(value, places, block[1], block[2], radius)
                block[2] &= ~near
                while near:
                    low = near & -near
                    member = block[0] + low.bit_length() - 1
                    links.append((int(prints[root]), int(prints[member])))
                    reached.append(member)
                    near ^= low
    return links


def _near(value: int, places: list[int], planes: list[int], among: int, radius: int) -> int:
    """The members of ``among`` within the radius of a value, as bits."""
    counters = [0] * (radius + 1).bit_length()
    left = among
    for b, plane in zip(places, planes):
        if not left:
            return 0
        carry = (plane ^ among if value >> b & 1 else plane) & left
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond = left  # distances that have come to radius + 1
        for i, counter in enumerate(counters):
            beyond &= counter if (radius + 1) >> i & 1 else ~counter
        left &= ~beyond
    return left


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for group in batch.column(0):
            found += links_within(group.values.to_numpy().view(np.uint64), radius)
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most ``max_distance`` bits apart.

    Two such fingerprints agree in all but ``max_distance`` of their eight bytes, so they meet in a
    group keyed by the other bytes. A group's members differ only in the bytes left out: with two
    left out it can never hold more than 65,536 fingerprints, however many documents there are.
    """
    keys = []
    for left_out in combinations(range(BYTES), max_distance):
        mask = ~sum(0xFF << 8 * b for b in left_out) & (1 << 64) - 1
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("layout"),
                             F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("shared")))
    groups = (
        prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.layout", "key.shared").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )
    return groups.mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of each row: (doc_id, row_hash, fingerprint, root, component_id).

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked; component_id is the
    smallest doc_id that links reach, the row's own included. row_hash (of id and text) tells rows
    with one doc_id apart, and root, a fingerprint, groups with one component_id. Exact copies meet in one fingerprint and are never compared with each
    other. Null and empty texts have fingerprint 0 and are linked like others; a null doc_id is the
    smallest only where its group has no other. An empty table gives an empty result.
    """
    rows = store(with_fingerprint(docs.select("doc_id", "text"), shingle_words)
                 .select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), "fingerprint"), "fingerprints")
    distinct = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(first, "root").select("fingerprint", "root", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "row_hash", "fingerprint", "root", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    The row with the smallest doc_id stays (a null id only if there is no other; ties: the smallest
    hash of the text).
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    # Unrelated groups may share component_id where ids are reused, but never their root.
    stays = (
        groups.groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_hash").alias("kept_hash")).distinct()
    )
    keyed = docs.withColumn("row_hash_", F.xxhash64("doc_id", "text"))
    kept = keyed.join(stays, keyed["doc_id"].eqNullSafe(stays["kept_id"]) & (F.col("row_hash_") == F.col("kept_hash")))
    return kept.dropDuplicates(["row_hash_", "doc_id"]).select(*[keyed[c] for c in docs.columns])
