"""Stretches of text that repeat themselves: runs of words with a short period, such as looping output.

A run of period q is a longest stretch whose words q apart are identical. It
counts from four periods on, and from six words. Laid over itself, shifted by
q, such a run agrees with itself for at least three periods, so every run holds
seeds: k-grams of words that come again q words later. Seeds are indexed, and
their pairs of occurrences are extended along the diagonal of their lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from crmscope.llm.batches import portions, split

SEED = 5  # words that a run of period 1 and six words shares with itself; runs of longer periods share more
PERIODS, WORDS = 4, 6  # the least a run has
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = pa.struct([("runs", RUNS), ("collapsed", pa.string())])


def _renamed(high: np.ndarray, low: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct pairs (high, low) found at ascending places ``at`` of ``n``.

    Returns the number at each place, 0 where a pair occurs once only, and all (place, next place of the same pair).
    """
    key = high.astype(np.int64) << 32 | low
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    same = key[1:] == key[:-1]
    number = np.cumsum(np.r_[True, ~same])[:len(key)]
    again = np.zeros(len(key), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    names = np.zeros(n, dtype=np.int64)
    names[at[again]] = number[again]
    return names, at[:-1][same], at[1:][same]


def _extended(ids: np.ndarray, left: int, lag: int, step: int) -> int:
    """How many words in a row, from ``left`` on in steps of 1 or -1, equal the word ``lag`` later."""
    done, size = 0, 16
    while True:
        if step > 0:
            a = ids[left + done:min(left + done + size, len(ids) - lag)]
            b = ids[left + done + lag:left + done + lag + len(a)]
        else:
            last = left - done + 1
            a = ids[max(last - size, 0):max(last, 0)][::-1]
            b = ids[max(last - size, 0) + lag:max(last, 0) + lag][::-1]
        differ = a != b
        if differ.any():
            return done + int(differ.argmax())
        done += len(a)
        if len(a) < size:
            return done
        size *= 4


def runs_of(ids: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a sequence of numbered words.

    Words of different texts must have different numbers, so that no run crosses from one text into the
    next; ``longest`` is the number of words of the longest text. Seeds of k words find the periods up
    to k that shorter seeds missed: there, the next occurrence of a seed is exactly one period away. So
    each place gives one pair at most, and k doubles until four periods no longer fit in a text.
    """
    n, width = len(ids), 1
    names, _, _ = _renamed(np.zeros(n, dtype=np.int64), ids, np.arange(n), n)
    runs, missed = [], 1
    for wider in _widths():
        if PERIODS * missed > longest:
            break
        at = np.flatnonzero(names[:max(n - wider + width, 0)])
        at = at[names[at + wider - width] > 0]  # a k-gram that comes again consists of parts that do
        if not len(at):
            break
        names, first, second = _renamed(names[at], names[at + wider - width], at, n)
        width = wider
        if width < SEED:
            continue
        lags = second - first
        fits = (lags >= missed) & (lags <= width)
        order = np.argsort(first[fits], kind="stable")
        furthest: dict[int, int] = {}  # where the last extension along each lag ended
        for place, lag in zip(first[fits][order].tolist(), lags[fits][order].tolist()):
            if place < furthest.get(lag, 0):
                continue
            start = place - _extended(ids, place - 1, lag, -1)
            end = place + _extended(ids, place, lag, 1)
            furthest[lag] = end
            if end + lag - start >= max(WORDS, PERIODS * lag):
                runs.append((start, end + lag - start, lag))
        missed = width + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _widths() -> Iterator[int]:
    yield from (2, 4, SEED)
    width = SEED
    while True:
        width *= 2
        yield width


def _find(texts: pa.Array) -> pa.Array:
    """Runs and the text without their repetitions, for each of some texts."""
    words, row, starts = split(texts)
    keep = np.ones(len(words), dtype=bool)
    runs: list[tuple[int, int, int]] = []
    if len(words):
        spelled = pc.dictionary_encode(words).indices.to_numpy()
        order = np.lexsort((spelled, row))  # numbers words anew in each text
        new = np.r_[True, (np.diff(spelled[order]) != 0) | (np.diff(row[order]) != 0)]
        ids = np.empty(len(words), dtype=np.int64)
        ids[order] = np.cumsum(new)
        runs = runs_of(ids, int(np.diff(starts).max()))
    for start, length, period in runs:
        keep[start + period:start + length] = False
    found = np.array(runs, dtype=np.int64).reshape(-1, 3)
    owner = row[found[:, 0]] if len(found) else found[:, 0]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(found[:, 0] - starts[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])],
                                   fields=list(RUNS.value_type)))
    kept = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(keep)][starts], pa.int32()), words.filter(pa.array(keep)))
    return pa.StructArray.from_arrays([listed, pc.binary_join(kept, " ")], fields=list(FOUND))


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with runs (start word, length, period; by start, then period) and collapsed.

    Words are runs of anything but ASCII white space, numbered from 0. collapsed holds the words left,
    joined by blanks, when of each run only the first period stays. Null and empty texts have no runs
    and collapse to an empty text. Texts are looked at whole, each by itself, so repeated rows give
    equal results and nothing is shuffled. An empty table gives an empty result. Columns of the
    result's names are replaced.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_find(part) for part in portions(texts)] or [pa.array([], FOUND)])

    given = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(F.struct(*given).alias("row_"), found(text).alias("found_")).select("row_.*", "found_.*")
