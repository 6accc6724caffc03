"""Word counts over prose lines, as DataFrame functions.

Tokens (exact, split at single spaces) and folded words (case-, accent- and
punctuation-insensitive) are defined in ``linewise.functions.text``.  All
counts are hash aggregations with map-side combining, so a very frequent word
is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import text
from linewise.operators.materialize import materialize
from linewise.operators.topk import top_k, top_k_per_group


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("doc_name", "line_no")) -> DataFrame:
    """One row per token: ``keep`` columns, position (1-based), word."""
    return lines.select(*keep, F.posexplode(text.tokens(F.col("value"))).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + F.lit(1)).cast("int").alias("position"), "word"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every exact token."""
    words = lines.select(F.explode(text.tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def folded(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per folded word: ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(text.folded_words(F.col("value"))).alias("word"))


def word_count_folded(lines: DataFrame) -> DataFrame:
    return folded(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent folded words, ties by word, ranked 1..k."""
    return top_k(word_count_folded(lines), [F.desc("occurrences"), F.asc("word")], k).select(
        "rank", "word", "occurrences"
    )


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per folded word: documents containing it and total occurrences.

    Occurrences are first summed per (word, document), so the distinct
    document count is formed from one row per pair.
    """
    per_doc = folded(lines, ("doc_name",)).groupBy("word", "doc_name").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").cast("bigint").alias("occurrences")
    )


def bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each pair of adjacent folded words within a line."""
    words = text.folded_words(F.col("value"))
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, 1 << 30))
    return (
        lines.select(F.inline(F.filter(pairs, lambda p: p.isNotNull())))
        .toDF("first", "second")
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def document_stats(lines: DataFrame) -> DataFrame:
    """Per document: lines, blank lines, folded words and characters."""
    per_line = lines.select(
        "doc_name",
        text.is_blank(F.col("value")).alias("_blank"),
        F.size(text.folded_words(F.col("value"))).alias("_words"),
        F.char_length("value").alias("_chars"),
    )
    return per_line.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.sum("_chars").cast("bigint").alias("chars"),
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """A HyperLogLog++ estimate of the number of distinct exact tokens."""
    words = lines.select(F.explode(text.tokens(F.col("value"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per document its ``k`` most telling folded words: frequent in it and rare
    in the others (occurrences times the logarithm of the inverse share of
    documents with the word)."""
    key = ["doc_name", "word"]
    counts = materialize(folded(lines, ("doc_name",)).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")), "words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    whole = lines.select("doc_name").distinct().agg(F.count(F.lit(1)).alias("whole"))
    rarity = spread.crossJoin(whole).select("word", F.log(F.col("whole") / F.col("documents")).alias("rarity"))
    scored = counts.join(rarity, "word").select(*key, "occurrences", (F.col("occurrences") * F.col("rarity")).alias("score"))
    best = top_k_per_group(scored, ["doc_name"], [F.desc("score"), F.asc("word")], k)
    return best.select("doc_name", "rank", "word", "occurrences", "score")
