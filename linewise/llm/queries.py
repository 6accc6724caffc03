"""The operators applied to whole tables with production parameters.

Each function takes a session and the folder with the tables ``documents``,
``labels`` and ``benchmark``, and returns the full result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import (
    compression_quality,
    decontamination,
    language_id,
    language_model,
    licenses,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    source_divergence,
    surrogates,
    token_alignment,
    token_counts,
)
from linewise.llm.corpus import id_remainder, read

# The setting with the secret that surrogates depend on: equal keys give equal surrogates.
SURROGATE_KEY = "spark.linewise.surrogateKey"


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, replaced``.

    Without a key in the session's settings, each run draws one that nobody keeps.
    """
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key.encode())


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    classifier = compression_quality.train(docs, read(spark, tables_dir, "labels"), ~held_out)
    return compression_quality.classify(docs, classifier).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality.score").alias("score"),
        (F.col("quality.score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and its edits."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    return language_id.identify(docs, ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "language.*"
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 4,096 tokens."""
    pieces = packing.tokenize(read(spark, tables_dir, "documents"), packing.word_tokenizer(), capacity=4096)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, capacity=4096)


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, min_words=50)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    return language_model.score(read(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = quality_rules.judge(docs, quality_rules.train(docs, read(spark, tables_dir, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "quality.*").select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule"
    )


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from the other sources of its language."""
    return source_divergence.divergence(read(spark, tables_dir, "documents"), min_documents=30, top_terms=50)


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.alignment(read(spark, tables_dir, "documents"), token_alignment.tokenizer_files())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.byte_tokenizer()).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )
