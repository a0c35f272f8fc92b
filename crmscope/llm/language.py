"""Language identification by cross-parsing against suffix automata.

One suffix automaton per language recognises every substring of a sample of
that language's labelled text. Reading a new text through it as long as the
automaton can follow cuts the text into phrases, each a longest match. Text in
the same language needs few, long phrases.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
PAD, GAP, FIRST = 0, 1, 2  # symbols: filler of the last block, everything between words, first letter
SHARED = 8  # symbols for all rarer letters together
SLICE = 1 << 20  # characters turned into symbols at once
BLOCK = 256  # symbols parsed in one run; a phrase never crosses a block's end
BATCH = 1 << 21  # symbols held at once
PIECES = 20  # places of a long text that training reads


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages as edge lists, small enough to travel with each task."""

    languages: tuple[str, ...]
    letters: str  # lower-case letters that have a symbol of their own
    symbols: int
    sizes: tuple[int, ...]  # sample length by language
    states: tuple[int, ...]  # number of automaton states by language
    edges: tuple[np.ndarray, ...]  # rows of (state, symbol, next state)

    def transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """One table for all languages, indexed by state offset + symbol, and each language's root offset.

        An entry is the offset of the next state; where the automaton can't go on it is the negated
        offset of the state that the symbol reaches from the root, where the next phrase begins.
        """
        roots = np.concatenate([[0], np.cumsum(self.states)[:-1]]) + 1
        table = np.zeros((sum(self.states) + 1, self.symbols), dtype=np.int32)
        for root, states, edges in zip(roots, self.states, self.edges):
            part = table[root:root + states]
            first = np.full(self.symbols, root, dtype=np.int32)
            own = edges[edges[:, 0] == 0]
            first[own[:, 1]] = own[:, 2] + root
            part[:] = -first
            part[edges[:, 0], edges[:, 1]] = edges[:, 2] + root
            part[:, PAD] = np.arange(root, root + states)
        return table.ravel() * self.symbols, (roots * self.symbols).astype(np.int32)


@lru_cache(maxsize=2)
def symbol_table(letters: str) -> np.ndarray:
    """Symbol of every code point; letters without a symbol of their own share the last ones."""
    own = {c: i + FIRST for i, c in enumerate(letters)}
    return np.array([own.get(low := chr(cp).lower()[0]) or FIRST + len(letters) + ord(low) % SHARED
                     if chr(cp).isalpha() else GAP for cp in range(sys.maxunicode + 1)], dtype=np.uint8)


def suffix_automaton(symbols: list[int]) -> tuple[int, np.ndarray]:
    """States and edges of the smallest automaton that follows exactly the substrings of a sequence."""
    after, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and s not in after[at]:
            after[at][s] = new
            at = link[at]
        if at < 0:
            continue
        to = after[at][s]
        if length[to] == length[at] + 1:
            link[new] = to
            continue
        twin = len(after)
        after.append(dict(after[to]))
        length.append(length[at] + 1)
        link.append(link[to])
        link[to] = link[new] = twin
        while at >= 0 and after[at].get(s) == to:
            after[at][s] = twin
            at = link[at]
    edges = np.array([(a, s, b) for a, out in enumerate(after) for s, b in out.items()], dtype=np.int32)
    return len(after), edges.reshape(-1, 3)


def text_symbols(text: str, table: np.ndarray) -> Iterator[np.ndarray]:
    """A text as symbols, slice by slice, with each run of other characters as one gap."""
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = table[codes]
        letter = symbols != GAP
        letter[1:] |= letter[:-1]
        letter[0] = True
        yield symbols[letter]


def spread_pieces(text: Column, seed: Column, size: int) -> Column:
    """``text``, or if it is longer than ``size`` that many characters from all over it.

    A long text is cut into equal stretches, and a piece at a hashed place of each is taken.
    """
    piece, stretch = size // PIECES, F.floor(F.length(text) / PIECES).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        text, i * stretch + F.pmod(F.xxhash64(seed, i), stretch - piece + 1).cast("int") + 1, F.lit(piece)))
    return F.when(F.length(text) <= size, text).otherwise(F.array_join(pieces, " "))


def train(labelled: DataFrame, texts_per_language: int = 200, letters_per_language: int = 40_000,
          max_symbols: int = 64) -> LanguageModel:
    """Learn from the columns text and lang of labelled rows; rows without either are left out.

    The fit uses a bounded sample: the ``texts_per_language`` texts of each language that come first
    by hash, up to ``letters_per_language`` characters in all and an eighth of that from one text,
    spread over its whole length.
    """
    share = letters_per_language // 8
    texts = labelled.where("lang is not null and text is not null").select(
        "lang", F.xxhash64("text").alias("hash"), "text")
    # Hashes are ranked within parts of a language first, so that no task sorts a whole language, and no
    # text is shuffled before it is chosen.
    chosen = texts.select("lang", "hash").distinct()
    for group in (["lang", F.col("hash") % 64], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= texts_per_language)
    sample = texts.join(F.broadcast(chosen), ["lang", "hash"]).select(
        "lang", "nth", spread_pieces(F.col("text"), F.col("hash"), share).alias("part")).distinct().orderBy(
        "lang", "nth", "part").collect()
    joined: dict[str, str] = {}
    for lang, _, part in sample:
        joined[lang] = (joined.get(lang, "") + " " + part)[:letters_per_language]
    joined = {lang: text for lang, text in joined.items() if any(map(str.isalpha, text))}
    counts = Counter(c for text in joined.values() for c in text.lower() if c.isalpha())
    letters = "".join(sorted(c for c, _ in counts.most_common(max_symbols - FIRST - SHARED)))
    symbols = FIRST + len(letters) + SHARED
    table = symbol_table(letters)
    learned = {lang: np.concatenate(list(text_symbols(text, table))).tolist() for lang, text in joined.items()}
    automata = [suffix_automaton(part) for part in learned.values()]
    return LanguageModel(tuple(learned), letters, symbols, tuple(map(len, learned.values())),
                         tuple(states for states, _ in automata), tuple(edges for _, edges in automata))


def phrases(blocks: np.ndarray, table: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Number of phrases of each block (a row of symbols) in each language: languages x blocks."""
    at = np.repeat(roots[:, None], len(blocks), axis=1)
    count = np.ones(at.shape, dtype=np.int32)
    for symbols in np.ascontiguousarray(blocks.T):
        following = table.take(at + symbols)
        count += following < 0
        at = np.abs(following)
    return count


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score; columns of these names are replaced.

    The language with the fewest phrases wins, after each count is weighed by the logarithm of its
    sample's length (longer samples give longer matches). The score is how far the winner's count
    lies below the runner-up's, from 0 (a tie, which goes to the first name) to 1. Texts that are
    null or have no letter get 'und' and 0. All characters of a text count, however long it is.
    """

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        to_symbols = symbol_table(model.letters)
        table, roots = model.transitions()
        weights = np.array([math.log2(n + 1) for n in model.sizes])
        for texts in batches:
            totals = np.zeros((len(model.languages), len(texts)))
            lettered = np.zeros(len(texts), dtype=bool)
            held, owners, size = [], [], 0
            for i, t in enumerate(texts):
                for part in text_symbols(t or "", to_symbols):
                    lettered[i] |= bool((part >= FIRST).any())
                    rows = -(-len(part) // BLOCK)
                    held.append(np.pad(part, (0, rows * BLOCK - len(part))).reshape(rows, BLOCK))
                    owners.append(np.full(rows, i))
                    size += rows * BLOCK
                    if size >= BATCH:
                        _add(totals, held, owners, table, roots)
                        held, owners, size = [], [], 0
            if held:
                _add(totals, held, owners, table, roots)
            yield _verdicts(totals * weights[:, None], lettered, model.languages)

    found = languages(F.col(text))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("language_", found).select(*kept, "language_.lang_pred", "language_.score")


def _add(totals: np.ndarray, held: list, owners: list, table: np.ndarray, roots: np.ndarray) -> None:
    counts, owner = phrases(np.concatenate(held), table, roots), np.concatenate(owners)
    for total, count in zip(totals, counts):
        total += np.bincount(owner, weights=count, minlength=len(total))


def _verdicts(lengths: np.ndarray, lettered: np.ndarray, languages: tuple[str, ...]) -> pd.DataFrame:
    if not languages:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(lettered), "score": np.zeros(len(lettered))})
    ranked = np.sort(lengths, axis=0)
    second = ranked[1] if len(languages) > 1 else ranked[0] * 2
    names = np.array(languages, dtype=object)[lengths.argmin(axis=0)]
    margin = 1 - ranked[0] / np.maximum(second, 1e-9)
    return pd.DataFrame({"lang_pred": np.where(lettered, names, UNKNOWN), "score": np.where(lettered, margin, 0.0)})
