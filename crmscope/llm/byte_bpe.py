"""Byte-level BPE encoding and decoding with the vocabulary of a rank file.

Merging pairs by rank takes many passes over a piece. The same tokens come from
one pass: take the longest vocabulary entry at each position, keep it only if
BPE would leave it and its left neighbour side by side, and otherwise try
shorter entries or step back.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 250_000  # words and neighbour pairs that a worker remembers before it starts anew
_WORD_START = re.compile(r" (?=\S)")


class Vocabulary:
    """Tokens of one rank file (base64 token and rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.by_rank = sorted(((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)),
                                  key=lambda item: item[1])
        self.sizes = np.zeros(self.by_rank[-1][1] + 1, dtype=np.int64)
        self.starts = np.zeros_like(self.sizes)
        self.sizes[[rank for _, rank in self.by_rank]] = [len(token) for token, _ in self.by_rank]
        self.starts[1:] = np.cumsum(self.sizes)[:-1]
        self.bytes = np.frombuffer(b"".join(token for token, _ in self.by_rank), dtype=np.uint8)

    def token(self, rank: int) -> bytes:
        return self.bytes[self.starts[rank]:self.starts[rank] + self.sizes[rank]].tobytes()

    def decode(self, packed: bytes) -> bytes:
        """The UTF-8 bytes behind packed token ids."""
        ids = np.frombuffer(packed, dtype="<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.bytes[places].tobytes()


class ByteBpe(Vocabulary):
    """Encoder for one rank file."""

    def __init__(self, path: str):
        super().__init__(path)
        self.ranks = dict(self.by_rank)
        self.size_list = self.sizes.tolist()
        self.joined: dict[tuple[int, int], int] = {}  # the entry that each pair of neighbours is merged to
        self.parts: dict[int, tuple[int, int]] = {}  # and the pair behind each entry
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.by_rank:
            if len(token) == 1 or self._learn_parts(token, rank):  # others can only be whole pieces
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT)
        self.shorter: dict[int, int | None] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _learn_parts(self, token: bytes, rank: int) -> bool:
        """Find the two entries whose merge makes a token; all lower ranks are known already."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is None or right is None or max(left, right) > rank:
                continue
            if all(x in self.parts or self.size_list[x] == 1 for x in (left, right)) and self._apart(left, right, rank):
                self.joined[left, right] = rank
                self.parts[rank] = left, right
                return True
        return False

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border between two neighbours.

        Goes back in time: the latest merge on either side of the border is undone, and a pair that
        stood there before must not have been due any earlier. Equal ranks merge from left to right.
        """
        while True:
            if self.joined.get((left, right), until) < until:
                return False
            if right >= left and right in self.parts:
                until, right = right + 1, self.parts[right][0]
            elif left in self.parts:
                until, left = left, self.parts[left][1]
            elif right in self.parts:
                until, right = right + 1, self.parts[right][0]
            else:
                return True

    def _compatible(self, left: int, right: int) -> bool:
        known = self.beside.get((left, right))
        if known is None:
            known = self.beside[left, right] = self._apart(left, right, len(self.sizes))
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest entry that is a proper prefix of a token."""
        if token not in self.shorter:
            text = self.token(token).decode("latin-1")
            prefixes = (text[:n] for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((self.automaton.get(p) for p in prefixes if p in self.automaton), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        sizes = self.size_list
        # Matches come by their end, so the longest of each start comes last.
        longest = {end + 1 - sizes[token]: token for end, token in self.automaton.iter(piece.decode("latin-1"))}
        ids: list[int] = []
        blocked: set[int] = set()  # positions from which the rest can't be encoded
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + sizes[token]
            if end not in blocked and (not ids or self._compatible(ids[-1], token)):
                ids.append(token)
                at, token = end, longest.get(end)
            elif (shorter := self._next_shorter(token)) is not None:
                token = shorter
            else:
                blocked.add(at)
                token = ids.pop()
                at -= sizes[token]
        return ids

    def _packed(self, text: str) -> bytes:
        ids = [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode("utf-8", "surrogatepass"))]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as little-endian unsigned 32-bit integers.

        A piece always begins at a space with a word behind it, so the text is first cut there, and
        what follows each such space is encoded once and remembered.
        """
        first, *words = _WORD_START.split(text)
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._packed(" " + word)
        packed = self._packed(first) + b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            self.words = {}
        if len(self.beside) > REMEMBERED:
            self.beside = {}
        return packed


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, built once in each worker."""
    return ByteBpe(path)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """The tokens of a rank file, read once in each worker."""
    return Vocabulary(path)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a rank file that every executor can read. Strings that look like
    special tokens are ordinary text. Null texts are encoded as empty ones; a column named ``to`` is
    replaced. ``decoded`` may name a column for the bytes that the ids stand for, as ``decode`` gives
    them: the same Python worker then does both, where two steps would need two workers for each task.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load(vocabulary)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load(vocabulary)
        for texts in batches:
            packed = [codec.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": packed, "decoded": [codec.decode(p) for p in packed]}, dtype=object)

    if decoded is None:
        return docs.withColumn(to, ids(F.col(text)))
    kept = [c for c in docs.columns if c not in (to, decoded)]
    return docs.withColumn("coded_", both(F.col(text))).select(
        *kept, F.col("coded_.ids").alias(to), F.col("coded_.decoded").alias(decoded))


def decode(docs: DataFrame, vocabulary: str, token_ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that packed token ids stand for; null ids give empty bytes."""

    @F.pandas_udf("binary")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_vocabulary(vocabulary)
        for packed in batches:
            yield pd.Series([codec.decode(p or b"") for p in packed], dtype=object)

    return docs.withColumn(to, texts(F.col(token_ids)))
