"""Near-duplicate documents by SimHash fingerprints compared bit-sliced.

A document's 64-bit fingerprint has a bit set where more than half of its
word-shingle hashes have it.  Two documents are linked when their fingerprints
differ in at most ``radius`` bits, and linked documents form one component.

Finding the links:

1. Equal fingerprints are collapsed first, so any number of exact copies is
   one row from here on.
2. The 64 bits are cut into ``radius + 1`` blocks.  Two fingerprints within
   the radius agree in at least one block, so only rows that share a block's
   value are compared.  A group of more than ``GROUP_ROWS`` fingerprints is cut
   again over the bits that are still free; after at most four cuts so few
   bits are free that a group cannot be larger.  No pair is lost and no task
   gets an unbounded group.
3. Within groups the bits are stored as vertical planes, 64 fingerprints to a
   machine word.  A carry-save counter adds one plane at a time to 64 distances
   at once, and a word is dropped as soon as all its distances exceed the
   radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import components
from linewise.llm.corpus import by_id_and_text, same_document, text_slices, utf8
from linewise.operators.materialize import materialize

BITS = 64
SEED = 42
# Largest group compared as a whole: 2**14 fingerprints.
GROUP_ROWS = 1 << 14
# (fingerprint, word) pairs and shingle hashes handled at once in a task.
WORK_ITEMS = 1 << 16
# Planes added between two looks at which words can be dropped.
PLANES_PER_CHECK = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; zero when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    left = total = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    while left:
        part = np.fromiter(hashes, np.uint64, min(left, WORK_ITEMS))
        rows = part.view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        left -= len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint BIGINT)`` for every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(text, shingle_words) for text in utf8(batch.column(1))]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint BIGINT")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cut(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` runs of the free bits fixed as well."""
    free = [1 << bit for bit in range(BITS) if not fixed >> bit & 1]
    return [fixed | sum(free[i * len(free) // parts : (i + 1) * len(free) // parts]) for i in range(parts)]


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """Rows ``(fixed, key, fp)``: fingerprints to compare within (fixed, key)."""
    done, masks = None, {0}
    rows = prints.select(F.lit(0).cast("bigint").alias("fixed"), "fp")
    while True:
        cuts = {mask: _cut(mask, radius + 1) for mask in sorted(masks)}
        table = F.create_map(
            *(
                item
                for mask, parts in cuts.items()
                for item in (
                    F.lit(_signed(mask)).cast("bigint"),
                    F.array(*(F.lit(_signed(p)).cast("bigint") for p in parts)),
                )
            )
        )
        rows = rows.select(F.explode(table[F.col("fixed")]).alias("fixed"), "fp")
        rows = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("fixed")))
        masks = {part for parts in cuts.values() for part in parts}
        sizes = rows.groupBy("fixed", "key").count()
        hot = materialize(sizes.where(F.col("count") > GROUP_ROWS).drop("count"), "groups")
        if hot.isEmpty():
            return rows if done is None else done.unionByName(rows)
        cold = rows.join(hot, ["fixed", "key"], "left_anti")
        done = cold if done is None else done.unionByName(cold)
        rows = materialize(rows.join(hot, ["fixed", "key"], "left_semi").select("fixed", "fp"), "groups")


def _greater(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the lanes whose count is above ``radius``."""
    above = np.zeros_like(counter[0]) if counter else np.uint64(0)
    equal = ~above
    for place in reversed(range(len(counter))):
        if radius >> place & 1:
            equal = equal & counter[place]
        else:
            above = above | (equal & counter[place])
            equal = equal & ~counter[place]
    return above


def _within(planes, prints, row, word, lanes, radius):
    """Pairs of positions at ``radius`` bits or fewer.

    Work item k compares fingerprint ``row[k]`` with those of the 64
    fingerprints of word ``word[k]`` whose bit is set in ``lanes[k]``.
    """
    counter = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(row), np.uint64)
    for bit in range(BITS):
        own = np.uint64(0) - ((prints[row] >> np.uint64(bit)) & np.uint64(1))
        carry = planes[bit][word] ^ own
        for place, digit in enumerate(counter):
            counter[place] = digit ^ carry
            carry = digit & carry
        over |= carry
        if (bit + 1) % PLANES_PER_CHECK == 0:
            lanes = lanes & ~(over | _greater(counter, radius))
            keep = np.flatnonzero(lanes)
            row, word, lanes, over = row[keep], word[keep], lanes[keep], over[keep]
            counter = [digit[keep] for digit in counter]
            if not len(keep):
                break
    item, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[item], word[item] * BITS + lane


def _join(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``labels`` (each a root) after uniting the pairs; the smaller root stays."""
    while True:
        one, two = labels[first], labels[second]
        if np.array_equal(one, two):
            return labels
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up


def link_groups(prints: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position of those it is linked with,
    directly or through others, inside its group.

    ``starts`` has the first position of every group, in order.
    """
    rows = len(prints)
    padded = np.zeros(-(-rows // BITS) * BITS, np.uint64)
    padded[:rows] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    sizes = np.diff(np.append(starts, rows))
    end = np.repeat(starts + sizes, sizes)
    position = np.arange(rows)
    # Words that hold later members of the same group.
    words = np.where(end > position + 1, (end - 1) // BITS - (position + 1) // BITS + 1, 0)
    upto = np.cumsum(words)
    labels = position.copy()
    for low in range(0, int(upto[-1]) if rows else 0, WORK_ITEMS):
        item = np.arange(low, min(low + WORK_ITEMS, int(upto[-1])))
        row = np.searchsorted(upto, item, side="right")
        word = (row + 1) // BITS + item - (upto[row] - words[row])
        from_lane = np.maximum(row + 1 - word * BITS, 0).astype(np.uint64)
        cut = np.maximum((word + 1) * BITS - end[row], 0).astype(np.uint64)
        lanes = (ALL << from_lane) & (ALL >> cut)
        labels = _join(labels, *_within(planes, prints, row, word, lanes, radius))
    return labels


def _links(rows: DataFrame, radius: int) -> DataFrame:
    """``(fp, linked)``: each fingerprint with the first one of its set in each group."""

    def found(table: pa.Table) -> pa.RecordBatch:
        fixed, key, signed = (table.column(i).to_numpy() for i in range(3))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (fixed[1:] != fixed[:-1])
        labels = link_groups(signed.view(np.uint64), np.flatnonzero(new), radius)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays(
            [pa.array(signed[moved]), pa.array(signed[labels[moved]])], ["fp", "linked"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted; a block ends where a group ends.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < 4 * GROUP_ROWS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            fixed, key = table.column(0).to_numpy(), table.column(1).to_numpy()
            last = np.flatnonzero((key != key[-1]) | (fixed != fixed[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield found(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield found(pa.Table.from_batches(held).combine_chunks())

    sorted_rows = rows.select("fixed", "key", "fp").repartition("fixed", "key").sortWithinPartitions("fixed", "key")
    return sorted_rows.mapInArrow(run, "fp BIGINT, linked BIGINT")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint BIGINT, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Null or empty texts have fingerprint zero and are
    linked like any other.  A null ``doc_id`` is kept and gets the component of
    its fingerprint.  Other columns of ``docs`` are not read.
    """
    prints = materialize(add_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(distinct, "fingerprints")
    roots = components(_links(_groups(distinct.select("fp"), radius), radius))
    member = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = member.join(smallest, "root").select("fp", "component_id")
    return prints.join(member, F.col("fingerprint") == F.col("fp")).select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one with its smallest id.

    Rows are told apart by id and text; a null id comes after all others.  Rows
    with equal id and text are one document and are collapsed.
    """
    found = materialize(near_duplicates(by_id_and_text(docs), shingle_words, radius), "components")
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    kept = docs.join(first, same_document(docs), "left_semi")
    repeated = found.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
