"""How far the vocabulary of each source departs from others in its language.

Term frequencies come from one pass over the texts.  Each task keeps an index of
the terms it has met, with their occurrences and documents for each source, and
when the index is full writes it out as a run sorted by term.  The runs are dealt
by hash into shards, each is merged in term order, and the sums of one term after
the other leave the merge: no task holds a vocabulary, and a frequent term or
source is one entry for each run.

Two sources are compared over all terms of their language, most of which at least
one of them lacks.  A term that a source lacks has the same smoothed share as any
other it lacks, so the distance starts from those shares, is corrected for the
terms each source has (from the histogram of its counts), and then for the terms
that both have, in one stream over the frequencies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.corpus import text_slices, utf8
from linewise.operators.materialize import materialize

# Entries of a task's index; each takes some 200 bytes.
RUN_ENTRIES = 600_000
MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole billionths, from counts with so much added to each.
SCALE = 1_000_000_000
ADDED = 5

# Letters stay, A-Z in lower case; everything else in ASCII becomes a space.
LETTERS = bytes(
    byte | 0x20 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256)
)

# Runs and shards are sorted by these columns.
ORDER = ["lang", "term", "source"]
RUN = pa.schema(
    [("lang", pa.string()), ("term", pa.binary()), ("source", pa.string()), ("count", pa.int64()), ("docs", pa.int64())]
)
RUN_SQL = "lang STRING, term BINARY, source STRING, count BIGINT, docs BIGINT"
FREQUENCY = pa.schema(
    [
        ("lang", pa.string()),
        ("term", pa.binary()),
        ("total", pa.int64()),
        ("sources", pa.list_(pa.struct([("source", pa.string()), ("count", pa.int64())]))),
    ]
)
FREQUENCY_SQL = "lang STRING, term BINARY, total BIGINT, sources ARRAY<STRUCT<source: STRING, count: BIGINT>>"


class Index:
    """Occurrences and documents of each term, by language and source."""

    def __init__(self) -> None:
        self.counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.entries = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        terms = text.translate(LETTERS).split()
        docs = self.docs[lang, source]
        before = len(docs)
        # The empty term stands for the source itself, which may have no other.
        docs.update({b"", *terms})
        self.counts[lang, source].update(terms)
        self.entries += len(docs) - before

    def run(self) -> list[pa.RecordBatch]:
        """The index as rows sorted by language, term and source."""
        size = sum(map(len, self.docs.values()))
        group = pa.array(np.repeat(np.arange(len(self.docs)), [*map(len, self.docs.values())]))
        counts = chain.from_iterable(map(self.counts[key].__getitem__, docs) for key, docs in self.docs.items())
        columns = {
            "lang": pa.array([lang for lang, _ in self.docs], pa.string()).take(group),
            "term": pa.array([*chain.from_iterable(self.docs.values())], pa.binary()),
            "source": pa.array([source for _, source in self.docs], pa.string()).take(group),
            "count": np.fromiter(counts, np.int64, size),
            "docs": np.fromiter(chain.from_iterable(docs.values() for docs in self.docs.values()), np.int64, size),
        }
        rows = pa.table(columns, RUN).sort_by([(name, "ascending") for name in ORDER])
        return rows.to_batches(max_chunksize=50_000)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = Index()
    for batch in text_slices(batches):
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, utf8(batch.column("text")), strict=True):
            index.add(lang, source, text)
            if index.entries >= RUN_ENTRIES:
                yield from index.run()
                index = Index()
    yield from index.run()


def _starts(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Where rows begin that differ from the one before in a column of ``names``."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for name in names:
        column = batch.column(name)
        new[1:] |= pc.not_equal(column[1:], column[: max(batch.num_rows - 1, 0)]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _merge_batch(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Adds up the postings of each term and source, and drops terms that too few
    documents have.  The first and the last term stay, as they may go on in other batches."""
    starts = _starts(batch, ORDER)
    if not len(starts):
        return batch
    sums = [pa.array(np.add.reduceat(batch.column(name).to_numpy(), starts)) for name in ("count", "docs")]
    batch = batch.select(ORDER).take(pa.array(starts))
    batch = pa.RecordBatch.from_arrays([*batch.columns, *sums], RUN.names)
    terms = _starts(batch, ORDER[:2])
    kept = np.add.reduceat(batch.column("docs").to_numpy(), terms) >= min_documents
    kept |= pc.binary_length(batch.column("term").take(pa.array(terms))).to_numpy() == 0
    kept[[0, -1]] = True
    return batch.filter(pa.array(np.repeat(kept, np.diff(terms, append=batch.num_rows))))


def frequencies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term, total, sources)``: the occurrences of each term that at least
    ``min_documents`` documents of the language have, in all and by source.

    The empty term of a language lists all its sources, with count 0.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = (_merge_batch(batch, min_documents) for batch in batches)
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in frequent)
        kept = []
        for (lang, term), postings in groupby(rows, itemgetter(0, 1)):
            counts: dict[str, int] = defaultdict(int)
            seen = 0
            for _, _, source, count, n in postings:
                counts[source] += count
                seen += n
            if seen >= min_documents or not term:
                sources = [{"source": source, "count": count} for source, count in counts.items()]
                kept.append({"lang": lang, "term": term, "total": sum(counts.values()), "sources": sources})
            if len(kept) == 5_000:
                yield pa.RecordBatch.from_pylist(kept, FREQUENCY)
                kept = []
        yield pa.RecordBatch.from_pylist(kept, FREQUENCY)

    runs = texts.mapInArrow(_runs, RUN_SQL).repartition("lang", "term").sortWithinPartitions(*ORDER)
    return runs.mapInArrow(merged, FREQUENCY_SQL)


def _share(count: Column, size: str, terms: str) -> Column:
    """One more than the smoothed share in whole billionths, in exact arithmetic."""
    part = (count.cast("decimal(20,0)") + ADDED) * SCALE
    return 1 + F.call_function("div", part, F.col(size).cast("decimal(20,0)") + ADDED * F.col(terms))


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, for each pair of sources, the corrections for terms that both have."""
    places: dict[str, dict[str, int]] = defaultdict(dict)
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, shares in zip(batch.column("lang").to_pylist(), batch.column("shares").to_pylist(), strict=True):
            place = places[lang]
            at = np.array([place.setdefault(share["source"], len(place)) for share in shares])
            own, none = (np.array([share[name] for share in shares]) for name in ("share", "none"))
            known = sums.get(lang, np.zeros((0, 0), np.int64))
            if len(place) > len(known):
                more = 2 * len(place) - len(known)
                known = sums[lang] = np.pad(known, (0, more))
            lacking = np.abs(own[:, None] - none)
            both = np.abs(own[:, None] - own) - lacking - lacking.T + np.abs(none[:, None] - none)
            known[np.ix_(at, at)] += both
    for lang, known in sums.items():
        names = np.array(list(places[lang]), object)
        one, other = np.nonzero(known[: len(names), : len(names)])
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * len(one), "source": names[one], "item": names[other], "common": known[one, other]}
        )


def _one_sided(shares: str, lacking: str, none: str) -> Column:
    """Corrections for the terms of one source, as if the other one had none of them."""
    return F.aggregate(
        shares,
        F.lit(0).cast("bigint"),
        lambda total, bar: total
        + bar["terms"] * (F.abs(bar["share"] - F.col(lacking)) - F.abs(F.col(none) - F.col(lacking))),
    )


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` has the distance to each other source: the sum of the differences
    of their shares over the language's terms.  Part ``term`` has the ``top_terms``
    terms whose share in the source exceeds that in the language most, and by how
    much.  Ranks start at 1, by falling value, then by item in UTF-8 order.

    Null columns count as empty ones, and sources without terms take part.  A
    language without terms in ``min_documents`` documents has distances of 0.
    Repeated rows count each.
    """
    found = materialize(frequencies(docs, min_documents), "frequencies")
    is_term = F.length("term") > 0
    langs = found.groupBy("lang").agg(F.count_if(is_term).alias("terms"), F.sum("total").alias("lang_size"))
    # "none" is the share of a term that the source lacks.
    counts = found.select("lang", "term", "total", F.inline("sources"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("size")).join(langs, "lang")
    sizes = sizes.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), "size", "terms")).otherwise(0))
    shares = counts.where(is_term & (F.col("count") > 0)).join(sizes, ["lang", "source"])
    shares = materialize(shares.withColumn("share", _share(F.col("count"), "size", "terms")), "shares")

    above = F.col("share") - _share(F.col("total"), "lang_size", "terms")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), above.alias("value"))

    together = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "none")).alias("shares"))
    common = together.where(F.size("shares") > 1).select("lang", "shares")
    common = common.mapInArrow(_common_terms, "lang STRING, source STRING, item STRING, common BIGINT")
    common = common.groupBy("lang", "source", "item").agg(F.sum("common").alias("common"))
    bars = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    bars = bars.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("bars"))
    sides = sizes.select("lang", "source", "terms", "none").join(bars, ["lang", "source"], "left")
    sides = sides.withColumn("bars", F.coalesce("bars", F.array().cast("array<struct<share: bigint, terms: bigint>>")))
    others = sides.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("bars").alias("item_bars"))
    distance = (
        F.col("terms") * F.abs(F.col("none") - F.col("item_none"))
        + _one_sided("bars", "item_none", "none")
        + _one_sided("item_bars", "none", "item_none")
        + F.coalesce("common", F.lit(0))
    )
    pairs = sides.join(others, "lang").where(F.col("source") != F.col("item")).join(common, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", distance.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(best)
