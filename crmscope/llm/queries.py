"""The operators of this subpackage applied to the tables of a snapshot folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crmscope.llm import (
    byte_bpe, language, manifest, mixing, neighbours, periodic_runs, pseudonyms, quality_classifier, quality_rules,
    shingle_join, simhash, token_counts, url_filter,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LONGEST = 2048  # tokens that fit a training sequence


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group (its smallest doc_id)."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones; the rest is held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = language.train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", "text")
    taken = mixing.mix_copies(docs, weights=(5, 2, 1), share=1.5, max_copies=2)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the bytes decoded from them."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, from two co-trained classifiers."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = quality_classifier.train(docs, _read(spark, folder, "labels"))
    return quality_classifier.score(docs, model).select("doc_id", "score", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses are blocked, and by which rule."""
    return url_filter.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, _tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > LONGEST).alias("over_limit"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether they keep it."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.statistics_and_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and the number of replacements."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key=pseudonyms.secret_key(), count="n_replaced")


def repetitions(docs: DataFrame) -> DataFrame:
    """The repeating runs of each document of (doc_id, text): their number, the longest, and digests of all.

    The longest run is null where there is none; of equally long ones it is the first, then that of the
    shortest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def received_documents(docs: DataFrame) -> DataFrame:
    """Whether each document came through unaltered, by its proof in a manifest of the documents as sent.

    ``docs`` holds doc_id, source, lang, n_chars, text as sent, and received, the text as it came.
    """
    def leaf(text: str) -> Column:
        return manifest.digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    sent = docs.select("doc_id", "lang", leaf("text").alias("leaf"), leaf("received").alias("received_leaf"))
    proven = manifest.with_proofs(sent, leaf="leaf", group="lang", key="doc_id")
    beside = F.transform("proof", lambda level: F.concat(level["left"], level["right"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", beside), 256).alias("proof_sha256"),
        manifest.folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their five-word shingles."""
    return shingle_join.similar_texts(_read(spark, folder, "documents"), words=5, percent=80)
