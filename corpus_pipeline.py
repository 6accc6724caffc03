"""Turns raw documents into packed training sequences.

Each stage reads what the one before kept.  All stages but the last return the
columns of ``documents``; the last returns token pieces with their sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import decontamination, language_id, line_dedup, packing, simhash
from linewise.llm.corpus import read, unused
from linewise.operators.materialize import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    return language_id.keep_identified(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts runs of lines that already occurred; ``n_chars`` follows the text."""
    removed = unused(docs, "lines_removed")
    found = line_dedup.remove_repeated_lines(docs, removed=removed)
    size = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", size).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_per_component(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096 tokens."""
    return packing.pack(packing.tokenize(docs, packing.word_tokenizer(), capacity=4096), capacity=4096)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
