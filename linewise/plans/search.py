"""What visitors searched for on the site, and the documents that answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import text
from linewise.operators.materialize import materialize
from linewise.operators.topk import top_k_per_group

# Okapi BM25: how soon more occurrences stop to count, and how much long documents lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def searched_phrases(requests: DataFrame) -> DataFrame:
    """``phrase, words, searches``: the folded words of each search request's ``q``, and
    how often they were searched.  A value that can't be decoded is taken as written."""
    query = F.substring("resource", len("/search?") + 1, 1 << 30)
    parameters = F.filter(F.split(query, "&"), lambda p: (p == "q") | p.startswith("q="))
    value = F.substring(F.get(parameters, F.lit(0)), 3, 1 << 30)
    words = text.folded_words(F.coalesce(F.try_url_decode(value), value))
    searches = requests.where(F.col("resource").startswith("/search?")).select(words.alias("words")).where(F.size("words") > 0)
    return searches.groupBy(F.array_join("words", " ").alias("phrase"), F.size("words").alias("words")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def search_results(requests: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each searched phrase, by BM25: ``phrase, rank,
    doc_name, searches, occurrences, score``.

    A phrase occurs where its words follow each other within a line.  Each line gives
    its runs of as many words as some phrase has, and these are joined to the phrases,
    so the work grows with the text and not with the number of phrases.
    """
    phrases = materialize(searched_phrases(requests), "phrases")
    # A few small numbers: searches are short.
    sizes = [row.words for row in phrases.select("words").distinct().collect()]
    folded = lines.select("doc_name", text.folded_words(F.col("value")).alias("words"))
    lengths = folded.groupBy("doc_name").agg(F.sum(F.size("words")).alias("length"))
    lengths = materialize(lengths, "document-lengths")

    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))
    by_size = folded.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    runs = by_size.where(F.size("words") >= F.col("size")).select("doc_name", F.explode(runs).alias("phrase"))
    found = runs.join(phrases.select("phrase", "searches"), "phrase")
    found = found.groupBy("phrase", "doc_name", "searches").agg(F.count(F.lit(1)).alias("occurrences"))
    found = materialize(found, "phrase-documents")

    documents = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    whole = lengths.agg(F.count(F.lit(1)).alias("whole"), F.avg("length").alias("mean_length"))
    rarity = F.log1p((F.col("whole") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    occurrences = F.col("occurrences")
    longer = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    score = rarity * (occurrences * (SATURATION + 1)) / (occurrences + longer)
    scored = found.join(documents, "phrase").join(lengths, "doc_name").crossJoin(whole).withColumn("score", score)
    best = top_k_per_group(scored, ["phrase"], [F.desc("score"), F.asc("doc_name")], k)
    return best.select("phrase", "rank", "doc_name", "searches", "occurrences", "score")
