"""Removing runs of lines that already occurred earlier in the corpus.

A run is a sequence of consecutive lines with at least ``min_words`` words in
total.  When a run occurs a second time, in the same or another document, the
later one is deleted; the first one stays.  In one document, only a run that begins
after the end of the first one counts as a later one.  Lines are compared without regard
to case and white space.  Lines without a word don't part a run; they go with
the lines around them.

Winnowing keeps the candidates few.  For every line the shortest run that
starts there, and the shortest that ends there, is a window; the smallest line
hash in a window is its fingerprint.  Equal runs select equal fingerprints, so
a window whose fingerprint is found at one place only cannot be repeated.
The windows around shared fingerprints are then compared as wholes; those that
overlap extend a match in both directions, line by line, to its full length.

All steps are grouped minima and joins on hashes.  No text is shuffled before
the last join, which brings the line numbers to delete back to their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.materialize import materialize

# A document is known by its id and a hash of its text, in case ids repeat.
DOCUMENT = ["doc_id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: its number, hash and word count."""
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.posexplode(F.split("text", "\n")).alias("line", "value"),
    )
    plain = F.trim(F.regexp_replace(F.lower("value"), r"\s+", " "))
    lines = lines.select(*DOCUMENT, "line", plain.alias("value")).where("value <> ''")
    spaces = F.length("value") - F.length(F.replace("value", F.lit(" "), F.lit("")))
    return (
        lines.select(*DOCUMENT, "line", F.xxhash64("value").alias("hash"), (spaces + 1).alias("words"))
        .repartition(*DOCUMENT)
        .dropDuplicates([*DOCUMENT, "line"])
    )


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of ``min_words`` words from, and up to, every line."""
    document = Window.partitionBy(*DOCUMENT)
    lines = lines.withColumn("upto", F.sum("words").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("before", F.col("upto") - F.col("words"))
    # A line belongs to the run while the lines between have too few words.
    ahead = document.orderBy("before").rangeBetween(0, min_words - 1)
    behind = document.orderBy("upto").rangeBetween(1 - min_words, 0)

    def run(frame) -> F.Column:
        return F.struct(
            F.min("line").over(frame).alias("first"),
            F.max("line").over(frame).alias("last"),
            (F.max("upto").over(frame) - F.min("before").over(frame)).alias("total"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("run"),
            F.min(F.struct("hash", "line")).over(frame).alias("mark"),
        )

    both = lines.select(*DOCUMENT, run(ahead).alias("ahead"), run(behind).alias("behind"))
    both = both.select(*DOCUMENT, F.explode(F.array("ahead", "behind")).alias("w"))
    return both.where(F.col("w.total") >= min_words).select(
        *DOCUMENT,
        F.col("w.first").alias("first"),
        F.col("w.last").alias("last"),
        F.col("w.run").alias("run"),
        F.col("w.mark.hash").alias("mark"),
        F.col("w.mark.line").alias("mark_line"),
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, version, lines)``: the numbers, from 0, of the lines to delete."""
    windows = materialize(_windows(_lines(docs), min_words), "runs")
    place = F.struct(*DOCUMENT, "mark_line")
    shared = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    found = windows.join(shared.select("mark"), "mark", "left_semi")
    place = F.struct(*DOCUMENT, "first", "last")
    origin = found.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest")
    elsewhere = F.struct(*DOCUMENT) > F.struct(*(F.col(f"origin.{name}") for name in DOCUMENT))
    later = found.join(origin.select("run", "origin"), "run").where(elsewhere | (F.col("first") > F.col("origin.last")))
    numbers = later.select(*DOCUMENT, "first", "last").distinct()
    return (
        numbers.select(*DOCUMENT, F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("line").alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later repeated runs cut from ``text``, and a column ``removed``.

    Every row stays.  A text of which no word is left becomes empty; null texts
    stay null.  Among documents, "earlier" goes by ``doc_id``, nulls first; rows
    with equal id and text are one document and are treated alike.  All other
    columns are kept as they are.
    """
    gone = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("lines").alias("_lines")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).when(F.trim(F.regexp_replace(rest, r"\s", "")) == "", "").otherwise(rest)
    out = [text.alias("text") if name == "text" else F.col(name) for name in docs.columns if name != removed]
    return docs.join(gone, same, "left").select(*out, F.coalesce(F.size("_lines"), F.lit(0)).alias(removed))
