"""Token counts of texts without building their token ids.

A text's words are counted first; each distinct word then goes through the
tokenizer once, and the text's count is the sum of frequency times pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F

REMEMBERED = 400_000  # words whose counts a worker remembers before it starts anew


class WordCounts(dict):
    """Number of tokens of each word seen so far, for a tokenizer that drops white space."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, words: set[bytes]) -> None:
        new = list(words)
        texts = [w.decode("utf-8", "replace") for w in new]
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))))

    def total(self, text: str) -> int:
        frequencies = Counter(text.encode("utf-8", "replace").split())
        self.learn({word for word in frequencies if word not in self})
        return sum(n * self[word] for word, n in frequencies.items())


@lru_cache(maxsize=4)
def _load(path: str) -> WordCounts:
    return WordCounts(path)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, as the tokenizer counts them.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can read. Its
    pre-tokenizer must drop white space, so that words never share a token. No begin or end tokens
    are added; special strings inside a text count as the tokenizer's default has it. The distinct
    words are joined to their counts inside each task: a shuffle would move the whole corpus word by
    word. Null and empty texts have 0 tokens; a column named ``to`` is replaced.
    """

    @F.pandas_udf("long")
    def totals(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _load(tokenizer)
        for texts in batches:
            out = []
            for t in texts:
                out.append(counts.total(t or ""))
                if len(counts) > REMEMBERED:
                    counts.clear()
            yield pd.Series(out, dtype="int64")

    return docs.withColumn(to, totals(F.col(text)))
