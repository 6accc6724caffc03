"""Finding licence phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is looked up among the word pairs of
the short templates, and every three words among those of the long ones.  A match
votes for a diagonal: the place in the text minus the place in the template.  A
template that occurs word for word gets a vote from each of its word groups on one
diagonal; words added or left out move the votes to a neighbouring one.  Phrases
count only when complete; for longer notices, neighbouring diagonals are merged and
the span they cover is verified.  Notices of related licences differ in few words,
so of overlapping ones only the most complete counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm import license_notices as notices
from linewise.llm.corpus import let
from linewise.operators.materialize import materialize

# Phrases that name a licence outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further names of well-known licences, which must occur word for word.
NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
    "released into the public domain": "public-domain",
}
# Whole notices, and sentences of them that often stand alone.
NOTICES = {
    notices.MIT: "mit",
    notices.APACHE: "apache",
    notices.GPL: "gpl",
    notices.LGPL: "lgpl",
    notices.AGPL: "agpl",
    notices.BSD: "bsd",
    notices.ISC: "isc",
    notices.MPL: "mpl",
    notices.EPL: "epl",
    notices.ZLIB: "zlib",
    notices.BOOST: "boost",
    notices.UNLICENSE: "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    notices.GPL_GRANT: "gpl",
    notices.LGPL_GRANT: "lgpl",
    notices.AGPL_GRANT: "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}
# Words of a voting group, for phrases and names and for notices.
PHRASE_GROUP, NOTICE_GROUP = 2, 3
# Diagonals so far apart still belong to one occurrence.
SHIFT = 2
# Share of a notice's word groups that must be found; an edited word spoils three of them.
COVERAGE = 0.6


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII, in lower case."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def _groups(found: Column, size: int) -> Column:
    """Hashes of each ``size`` neighbouring words with their places."""
    places = F.when(F.size(found) >= size, F.sequence(F.lit(0), F.size(found) - size))
    return F.transform(
        F.coalesce(places, F.array().cast("array<int>")),
        lambda at: F.struct(at.alias("at"), F.xxhash64(*(F.get(found, at + i) for i in range(size))).alias("hash")),
    )


def _templates(spark: SparkSession) -> DataFrame:
    """A row for each word group of each template."""

    def voting(texts: dict[str, str], size: int, base: bool) -> DataFrame:
        rows = spark.createDataFrame([*texts.items()], "template STRING, label STRING")
        groups = rows.select("*", let(words(F.col("template")), lambda own: _groups(own, size)).alias("groups"))
        return groups.select(
            F.xxhash64("template").alias("template"),
            "label",
            F.lit(base).alias("base"),
            F.lit(size).alias("width"),
            F.size("groups").alias("size"),
            F.inline("groups").alias("place", "hash"),
        )

    short = voting(PHRASES, PHRASE_GROUP, True).unionByName(voting(NAMES, PHRASE_GROUP, False))
    return short.unionByName(voting(NOTICES, NOTICE_GROUP, False))


def _search(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their number of words, and the spans found in them."""
    templates = _templates(docs.sparkSession)
    known = [row[0] for row in templates.select("hash").distinct().collect()]

    def found(own: Column) -> Column:
        groups = (F.filter(_groups(own, size), lambda g: g["hash"].isin(known)) for size in (PHRASE_GROUP, NOTICE_GROUP))
        return F.struct(F.size(own).cast("long").alias("n_words"), F.concat(*groups).alias("groups"))

    # Written once, so that the row numbers stay the same for later joins.
    counted = docs.select("doc_id", let(words(F.col("text")), found).alias("found"))
    rows = counted.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.n_words", "found.groups")
    rows = materialize(rows, "word-groups")

    votes = rows.select("row", "doc_id", F.inline("groups").alias("at", "hash"))
    votes = votes.join(F.broadcast(templates), "hash").withColumn("diagonal", F.col("at") - F.col("place"))
    template = ["row", "doc_id", "template", "label", "base", "width", "size"]
    diagonals = votes.groupBy(*template, "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max(F.col("at") + F.col("width")).alias("end")
    )
    phrases = diagonals.where((F.col("width") == PHRASE_GROUP) & (F.col("votes") == F.col("size")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT).cast("int")
    merged = (
        diagonals.where(F.col("width") == NOTICE_GROUP)
        .withColumn("apart", F.coalesce(apart, F.lit(0)))
        .withColumn("band", F.sum("apart").over(order))
        .groupBy(*template, "band")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("end").alias("end"))
        .where(F.col("votes") >= COVERAGE * F.col("size"))
        .where(F.col("end") - F.col("first") <= F.col("size") / COVERAGE)
    )
    columns = ["row", "doc_id", "label", "base", "first", "end"]
    share = F.least(F.lit(1.0), F.col("votes") / F.col("size")).alias("share")
    return rows, phrases.select(*columns, share).unionByName(_most_complete(merged.select(*columns, "votes", share)))


def _most_complete(found: DataFrame) -> DataFrame:
    """Of notices that overlap in a text, those with the most votes."""
    order = Window.partitionBy("row").orderBy("first", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    own = Window.partitionBy("row", "place")
    return (
        found.withColumn("apart", F.coalesce(F.col("first") >= before, F.lit(False)).cast("int"))
        .withColumn("place", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("most", F.max("votes").over(own))
        .where(F.col("votes") == F.col("most"))
        .drop("apart", "place", "most", "votes")
    )


def spans(docs: DataFrame) -> DataFrame:
    """One row for each place that names or quotes a licence: ``(doc_id, label,
    first_word, end_word, share)``, with words counted from 0 and the share of the
    template's word groups found there.  Null and empty texts have none."""
    found = _search(docs)[1]
    return found.select("doc_id", "label", F.col("first").alias("first_word"), F.col("end").alias("end_word"), "share")


def scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``(doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score)``.

    ``n_base`` counts the places of the phrases in ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest of them, counted from 0, or null.
    ``labels`` adds those of ``NAMES`` and ``NOTICES``; both lists are distinct,
    sorted and joined by commas.  ``score`` is the best template's share of word
    groups found, 0 without a match.  Null and empty texts have no words.
    """
    rows, found = _search(docs)

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    base_first = F.when(F.col("base"), F.col("first").cast("long"))
    by_row = found.groupBy("row").agg(
        F.count_if("base").alias("n_base"),
        F.min(base_first).alias("first_word"),
        F.max(base_first).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    empty = {"n_base": F.lit(0), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        "n_words",
        *(
            F.coalesce(name, empty[name]).alias(name) if name in empty else F.col(name)
            for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")
        ),
    )
