"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens.  How well pieces fit
depends on their lengths alone, so the packing is solved on the histogram of
lengths, which has at most ``capacity`` entries however large the corpus is:

1. Dominance reduction.  A sequence that is provably no worse than any other
   that holds its longest piece is fixed for good: a piece beside which nothing
   fits; a piece and the longest that fits, when that fills the sequence or no
   two fit; a piece, the longest that fits and the longest of at most half the
   room, when these fit together and no three do.
2. The remainder is packed best-fit, longest pieces first.

The result is a list of patterns (lengths that share a sequence, and how
often).  Every piece then finds its place from its rank among the pieces of
its length; the ranks come from counts per task, never from sorting a length
in one task.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linewise.llm.corpus import extended, text_slices, utf8
from linewise.operators.materialize import materialize

END_ID = 1
CACHED_WORDS = 400_000
TOKEN_BYTES = 4


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit bytes.

    The tokenizer never joins tokens over white space, so a text's ids are its
    words' ids one after the other.  It also ignores case and parts letters from
    the punctuation after them, so most new words are made of known ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.parts: dict[str, bytes] = {}
        self.bytes_as_letters = ByteLevel(add_prefix_space=False, use_regex=False)

    def part(self, text: str) -> bytes:
        if text not in self.parts:
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                # One run of letters, already in normal form, goes to the merges directly.
                letters = text if text.isascii() else self.bytes_as_letters.pre_tokenize_str(text)[0][0]
                ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.parts[text] = np.array(ids, "<u4").tobytes()
        return self.parts[text]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if letters.isalpha() and "\u03a3" not in letters:  # capital sigma has two lower-case forms
            found = self.part(letters.lower()) + self.part(word[len(letters) :])
        else:
            found = self.part(word)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.parts) > CACHED_WORDS:
            self.parts.clear()
        # Spaces and line ends only: rarer white space stays inside a "word".
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_open: dict[int, WordIds] = {}


def _words(source: str) -> WordIds:
    """One cache per Python worker, kept from task to task."""
    key = hash(source)
    if key not in _open:
        _open.clear()
        _open[key] = WordIds(Tokenizer.from_str(source))
    return _open[key]


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Pieces ``(doc_id, piece, start, length, ids)`` of every document.

    A document's ids end with ``end_id``, so a null or empty text is one piece
    of one token.  Only longer documents are cut, every ``capacity`` tokens.
    ``ids`` holds unsigned little-endian 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * TOKEN_BYTES
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        for batch in text_slices(batches, 256):
            rows: list[int] = []
            parts: list[bytes] = []
            number: list[int] = []
            for row, text in enumerate(utf8(batch.column(1))):
                ids = words.of(text.decode()) + end
                pieces = range(0, len(ids), step)
                rows += [row] * len(pieces)
                number += range(len(pieces))
                parts += [ids[at : at + step] for at in pieces]
            piece = np.array(number, np.int32)
            length = np.array([len(p) // TOKEN_BYTES for p in parts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece),
                    pa.array(piece.astype(np.int64) * capacity),
                    pa.array(length),
                    pa.array(parts, pa.binary()),
                ],
                names,
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )


def solve(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths, times)`` that use every piece of the histogram once."""
    left = {length: times for length, times in counts.items() if times > 0}
    lengths = sorted(left)
    patterns: list[tuple[tuple[int, ...], int]] = []

    def take(*pattern: int) -> None:
        """Fix the pattern as often as its pieces allow."""
        need = {length: pattern.count(length) for length in pattern}
        times = min(left[length] // n for length, n in need.items())
        if times:
            patterns.append((pattern, times))
        for length, n in need.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.pop(bisect_left(lengths, length))

    def longest_within(room: int, taken: tuple[int, ...]) -> int:
        """The longest piece of at most ``room`` that is left beside ``taken``; 0: none."""
        for at in reversed(range(bisect_right(lengths, room))):
            if left[lengths[at]] > taken.count(lengths[at]):
                return lengths[at]
        return 0

    def shortest(number: int, taken: int) -> int:
        """Total of the ``number`` shortest pieces beside one of ``taken``; more than any room if fewer are left."""
        total = 0
        for length in lengths:
            used = min(number, left[length] - (length == taken))
            total, number = total + used * length, number - used
            if not number:
                return total
        return capacity + 1

    for piece in sorted(left, reverse=True):
        while piece in left:
            room = capacity - piece
            partner = longest_within(room, (piece,))
            if not partner:
                take(piece)
            elif partner == room or shortest(2, piece) > room:
                take(piece, partner)
            else:
                # Of two pieces that fit, the smaller is at most half the room.
                third = longest_within(room // 2, (piece, partner))
                if not third or partner + third > room or shortest(3, piece) <= room:
                    break
                take(piece, partner, third)

    # Best fit: open sequences by the room they have left.
    open_rooms: list[int] = []
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(pattern: tuple[int, ...], times: int) -> None:
        room = capacity - sum(pattern)
        if room not in rooms:
            rooms[room] = []
            insort(open_rooms, room)
        rooms[room].append((pattern, times))

    for length in sorted(left, reverse=True):
        times = left[length]
        while times:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                each = capacity // length
                if times >= each:
                    put((length,) * each, times // each)
                if times % each:
                    put((length,) * (times % each), 1)
                break
            room = open_rooms[at]
            pattern, there = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
                open_rooms.pop(at)
            each = min(room // length, times)
            used = min(there, times // each)
            put(pattern + (length,) * each, used)
            if there > used:
                put(pattern, there - used)
            times -= used * each
    return patterns + [item for found in rooms.values() for item in found]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rows (rank before, first sequence, offset), one for each place
    of a pattern; the pieces of ranks from there on fill that place in turn."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            found.setdefault(length, []).append((rank, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other
    columns are kept.  The pieces of a sequence lie one after the other from
    offset 0.  Equal lengths are interchangeable, so which of them share a
    sequence is arbitrary.  No rows give no rows.
    """
    columns = pieces.columns
    schema = pieces.schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(columns.index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            first = np.searchsorted(ordered, ordered)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - first
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(rank)],
                [*columns, "_task", "_rank"],
            )

    numbered = extended(schema, _task=IntegerType(), _rank=LongType())
    stored = materialize(pieces.mapInArrow(number, numbered), "pieces")
    tally = materialize(stored.groupBy("length", "_task").agg(F.count("*").alias("n")), "lengths")
    # One row for each length: at most ``capacity`` of them reach the driver.
    counts = {row[0]: row[1] for row in tally.groupBy("length").agg(F.sum("n")).collect()}
    places = _places(solve(counts, capacity))

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tally.select("length", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(columns.index("length")).to_numpy()
            rank = batch.column(len(columns)).to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                table = places[int(value)]
                at = np.searchsorted(table[:, 0], rank[rows], side="right") - 1
                sequence[rows] = table[at, 1] + rank[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(sequence), pa.array(offset)],
                [*columns, "sequence_id", "offset"],
            )

    ranked = stored.join(starts, ["length", "_task"]).select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(place, extended(schema, sequence_id=LongType(), offset=LongType()))
