"""Texts as Arrow arrays, cut into words by array operations. Words are runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION = 8 << 20  # bytes of text cut into words together


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes, or of one text where it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        end = max(int(np.searchsorted(ends, before + size, side="right")), start + 1)
        yield texts.slice(start, end - start)
        start = end


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, the number of each word's text, and where each text starts among the words.

    The last has one entry more, the number of words. Null is a text without words.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, row = pieces.flatten(), pc.list_parent_indices(pieces)
    full = pc.greater(pc.binary_length(words), 0)  # a text without words is split into one empty word
    words, row = words.filter(full), row.filter(full).to_numpy()
    return words, row, np.searchsorted(row, np.arange(len(texts) + 1))
