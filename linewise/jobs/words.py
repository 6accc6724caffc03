"""Runnable word-count queries and jobs.

Queries take ``(spark, tables_dir)``, where ``tables_dir`` holds
``text_lines.parquet``.  ``run_word_count`` is the classic job over a folder
of text files, local or on a distributed file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.plans import words
from linewise.sources import sinks, tables, textfiles


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.text_lines(spark, tables_dir)


def run_word_count(spark: SparkSession, input_folder: str, output_path: str) -> None:
    """Read every text file below ``input_folder``, count each space-separated
    token, and write ``word, occurrences`` as Parquet to ``output_path``."""
    sinks.write_table(words.word_count(textfiles.read_lines(spark, input_folder)), output_path)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``."""
    return textfiles.read_lines(spark, folder)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token with its position."""
    return words.tokenize(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every exact token."""
    return words.word_count(_lines(spark, tables_dir))


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every folded word."""
    return words.word_count_folded(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent folded words, ranked."""
    return words.top_words(_lines(spark, tables_dir), 20)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each folded word, and its occurrences."""
    return words.word_document_frequency(_lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of adjacent folded word pairs within lines."""
    return words.bigram_count(_lines(spark, tables_dir))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, blank lines, folded words and characters."""
    return words.document_stats(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct tokens."""
    return words.approx_distinct_words(_lines(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most telling words of every document."""
    return words.document_keywords(_lines(spark, tables_dir))
