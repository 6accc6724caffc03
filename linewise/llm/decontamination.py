"""Finding benchmark items inside documents, also when a few words were changed.

Edit distance over words is turned into Hamming distance by a random walk (the
CGK embedding): reading a word sequence step by step, a random bit that depends
on the step and the word decides whether to go on to the next word or to repeat
it.  Two sequences that differ in few edits fall back into step soon, so their
walks agree in most places.

Each repetition draws new random bits and samples two places of the walk.  A
window of a document is a candidate for an item when the samples are equal.
The number of repetitions follows from the wanted recall.  To keep the windows
few, an item's walk starts at one of its rarer words, another one in each
repetition; the start tells where the item-sized window lies.  Candidates are
then verified by their exact edit distance.

A walk never leaves its item: one that starts near the end waits at the last word.
So each word of a short item can start a walk, and items of any length are found,
down to a single word.

In scripts that put no spaces between words, each character is a word.

Items are sent to the tasks in blocks of at most ``BLOCK_ITEMS``; a larger
benchmark takes one pass over the documents for each block.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linewise.llm.corpus import by_id_and_text, same_document, text_slices

BLOCK_ITEMS = 20_000
# The later sampled place of the walk is drawn from the steps 1 to this one.
LAST_STEP = 4
FILTER_BITS = 22
PUNCTUATION = bytes.maketrans(
    bytes(c for c in range(128) if not chr(c).isalnum()), b" " * sum(not chr(c).isalnum() for c in range(128))
)
# Characters of Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer and their neighbours.
UNSPACED = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)
WIDE_PUNCTUATION = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def symbols(text: str) -> np.ndarray:
    """A text's words, without case and ASCII punctuation, as 32-bit numbers."""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \1 ", WIDE_PUNCTUATION.sub(" ", text))
    words = text.lower().encode("utf-8", "replace").translate(PUNCTUATION).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def repetitions(max_edits: float, recall: float) -> int:
    """Repetitions needed to find an item with that share of words edited."""
    kept = (1 - max_edits) ** (1 + LAST_STEP / 2)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - kept)))


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(salt * 2 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def _pair(sequence: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each start, one number made of the words at the two sampled steps."""
    return _mix(sequence[starts], 1) ^ (_mix(sequence[at], 3) >> np.uint64(7))


def walk_ends(sequence: np.ndarray, starts: np.ndarray, repetition: int) -> np.ndarray:
    """Where the walk from each start is at the later of its two sampled steps."""
    at = starts.copy()
    for step in range(1 + repetition % LAST_STEP):
        bit = _mix(sequence[at], 64 * repetition + step) >> np.uint64(40) & np.uint64(1)
        at = np.minimum(at + bit.astype(np.int64), len(sequence) - 1)
    return at


def substring_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to a part of ``text``, and the end
    of the first such part (bit-parallel, one integer for a whole column)."""
    size = len(item)
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = (size, 0)
    for i, word in enumerate(text.tolist()):
        match = where.get(word, 0)
        across = match | down
        diagonal = (((match & up) + up) ^ up) | match
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(across | rise)) & full, rise & across
        if score < best[0]:
            best = (score, i + 1)
    return best


class Index:
    """The sampled walks of a block of items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], max_edits: float, recall: float):
        self.items, self.max_edits = items, max_edits
        self.rounds = repetitions(max_edits, recall)
        common = Counter(word for _, words in items for word in set(words.tolist()))
        # A table for each repetition and number of words that follow the start in its item.
        keys: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.anchors = np.zeros(1 << FILTER_BITS, bool)
        for number, (_, words) in enumerate(items):
            rarity = [(common[word], crc32(word.to_bytes(4, "little"))) for word in words.tolist()]
            # Words near the end start a walk only where the item has too few others.
            usable = max(len(words) - LAST_STEP, min(len(words), self.rounds))
            order = sorted(range(usable), key=rarity.__getitem__)
            for repetition in range(self.rounds):
                start = order[repetition % usable]
                where = np.array([start])
                key = int(_pair(words, where, walk_ends(words, where, repetition))[0])
                keys.setdefault((repetition, min(LAST_STEP, len(words) - 1 - start)), []).append((key, number, start))
                self.anchors[int(words[start]) & (1 << FILTER_BITS) - 1] = True
        self.keys = {}
        for table, found in keys.items():
            found.sort()
            self.keys[table] = np.array([k for k, _, _ in found], np.uint64), np.array([x[1:] for x in found], np.int64)

    def leaks(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item_id, distance, first word, end)`` of the items found.

        The walks of all texts are made together; an item that lies wholly in a
        text is sampled there, because its walks don't leave it.
        """
        bounds = np.cumsum([0, *map(len, texts)])
        words = np.concatenate([np.zeros(0, np.uint32), *texts])
        starts = np.flatnonzero(self.anchors[words & np.uint32((1 << FILTER_BITS) - 1)])
        if not len(starts):
            return []
        windows: set[tuple[int, int, int]] = set()
        ends = [walk_ends(words, starts, repetition) for repetition in range(self.rounds)]
        for (repetition, room), (keys, owners) in self.keys.items():
            sampled = _pair(words, starts, np.minimum(ends[repetition], starts + room))
            low, high = np.searchsorted(keys, sampled), np.searchsorted(keys, sampled, side="right")
            hits = np.flatnonzero(high > low)
            text = np.searchsorted(bounds, starts[hits], side="right") - 1
            for i, own in zip(hits.tolist(), text.tolist(), strict=True):
                windows.update((own, int(n), int(starts[i] - bounds[own] - at)) for n, at in owners[low[i] : high[i]])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, number, start in sorted(windows):
            item = self.items[number][1]
            slack = int(self.max_edits * len(item))
            low, high = max(0, start - slack), max(0, start + len(item) + slack)
            near = texts[text][low:high]
            distance, end = substring_distance(item, near)
            if distance <= slack and distance < best.get((text, number), (len(item),))[0]:
                _, back = substring_distance(item[::-1], near[:end][::-1])
                best[text, number] = (distance, low + end - back, low + end)
        return [(text, self.items[number][0], *found) for (text, number), found in best.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """One row for each document and benchmark item that it contains:
    ``(doc_id, item_id, distance, first_word, end_word)``.

    An item is contained if it can be made from consecutive words of the text by
    changing, adding or removing at most ``max_edits`` of its words; case and
    ASCII punctuation don't count.  In scripts without spaces, such as Chinese or
    Thai, each character counts as a word, and wide punctuation doesn't count.

    An item too short for an edit must occur as it is: with the default, one of fewer
    than five words.  Leave single everyday words out of ``benchmark``; they are in
    most texts.  Null and empty texts contain nothing, and items without a word are in
    no document.  Repeated documents and items give repeated rows.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id {id_kind}, item_id {item_kind.simpleString()}, distance INT, first_word BIGINT, end_word BIGINT"
    blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))

    def search(block: int) -> DataFrame:
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(row[0], symbols(row[1] or "")) for row in own.select("item_id", "text").toLocalIterator()]
        index = Index([item for item in items if len(item[1])], max_edits, recall)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                rows = shared.value.leaks([symbols(text or "") for text in batch.column(1).to_pylist()])
                row, item, distance, first, end = zip(*rows, strict=True) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(item, item_type),
                        pa.array(distance, pa.int32()),
                        pa.array(first, pa.int64()),
                        pa.array(end, pa.int64()),
                    ],
                    ["doc_id", "item_id", "distance", "first_word", "end_word"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    item_type = to_arrow_type(item_kind)
    return reduce(DataFrame.unionByName, map(search, range(blocks)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Rows are told apart by id and text, so a clean text stays even when its id is
    null or shared with a text that goes.
    """
    found = contaminated(by_id_and_text(docs), benchmark, max_edits, recall).select("doc_id").distinct()
    return docs.join(found.select("doc_id.*"), same_document(docs), "left_anti")
