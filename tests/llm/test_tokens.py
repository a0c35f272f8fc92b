"""Token ids and counts against the libraries that define them, on texts made up to be difficult."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from crmscope.llm import byte_bpe, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ALPHABET = "ab'stre vll d  \n\t\x1c\x85\xa0éÉΣς1²½٣中文한글!?#_İ𝒳🤖"


def odd_texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(1500)]
    return made + ["", None, "a" * 3000, " " * 500, "<|endoftext|> x<|startoftext|>y", "word " * 20_000]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                mergeable_ranks=dict(byte_bpe.load_vocabulary(RANKS).by_rank))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "id int, text string")
    at_once = {r["id"]: r for r in byte_bpe.encode(docs, RANKS, decoded="decoded").collect()}
    for row in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect():
        assert row == at_once[row["id"]]
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "n_tokens int, text string")
    for row in token_counts.with_token_counts(docs, WORDS).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False))
