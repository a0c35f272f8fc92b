"""A training corpus from raw documents, in five stages that each read what the last one wrote.

Quality rules drop bad texts, one document of each near-duplicate group stays,
personal data gets pseudonyms, sources are mixed to their target weights, and
the mix is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crmscope.llm import byte_bpe, mixing, pseudonyms, quality_rules, simhash
from crmscope.plans.storage import store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data; n_chars, where there is one, follows the new text."""
    hidden = pseudonyms.pseudonymize(docs, key=pseudonyms.secret_key())
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed(docs, weights=(5, 2, 1), share=1.5, max_copies=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids (packed little-endian unsigned 32-bit integers) that decode to their texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs, vocabulary, decoded="decoded")
    intact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", F.expr("length(token_ids) div 4").alias("n_tokens"), "token_ids",
                          intact.alias("intact"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a snapshot folder; each result is written to the shared folder and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
