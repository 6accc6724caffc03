"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut a text at some of the same bytes.  Between two such cuts lies a
group: the tokens of either side that cover the same bytes.  Tokens that overlap
are linked, and how many documents link a pair of ids tells how well the two
vocabularies match.

Most groups hold one token of each side with the same bytes.  For these the second
id follows from the first, by a table made once from the vocabularies, so they are
counted in a vector as long as the first vocabulary.  Only pairs from irregular
groups are shuffled, once for each block of documents that has them.

Documents are read in blocks of about ``BLOCK_CHARACTERS``.  A block is one row: the
figures of its documents, and their links as places in the block's list of pairs.
The corpus counts of these pairs are joined to that list, never to documents, so a
pair that a third of all documents have is one entry for each block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from linewise.llm.byte_tokens import PRE_TOKENS, stretches
from linewise.llm.corpus import text_slices, utf8
from linewise.operators.materialize import materialize

BLOCK_CHARACTERS = 8_000_000
SPACE = "▁"
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level tokenizer's text and the piece model's bytes, to be sent to the tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with (
        open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first,
        open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second,
    ):
        return first.read(), second.read()


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the letters from 256 on for the rest."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and which tokens are the same."""

    def __init__(self, files: tuple[str, bytes]):
        value = letter_bytes()
        model = json.loads(files[0])["model"]
        self.library = Tokenizer.from_str(files[0])
        self.library.encode_special_tokens = True
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if self.library.normalizer or merged != sorted(merged):
            raise ValueError("the first tokenizer changes texts, or doesn't number its tokens in the order of their merges")
        special = self.library.get_added_tokens_decoder()
        ranks = {bytes(value[c] for c in name): i for name, i in model["vocab"].items() if i not in special}
        self.first = Encoding("first", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.size = self.library.get_vocab_size()
        self.first_length = np.zeros(self.size, np.int64)
        self.first_length[list(ranks.values())] = [*map(len, ranks)]

        self.second = SentencePieceProcessor(model_proto=files[1])
        pieces = range(self.second.get_piece_size())
        is_byte = [self.second.is_byte(i) for i in pieces]
        names = [self.second.id_to_piece(i) for i in pieces]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the second tokenizer has pieces that go on over a space")
        self.second_bytes = [
            bytes([int(name[3:-1], 16)]) if byte else name.replace(SPACE, " ").encode()
            for name, byte in zip(names, is_byte, strict=True)
        ]
        self.second_length = np.array([*map(len, self.second_bytes)])
        # A character has a piece of its own before it is spelt in bytes.
        same = {self.second_bytes[i]: i for i in sorted(pieces, key=lambda i: not is_byte[i])}
        self.same = np.full(self.size, -1)
        self.same[list(ranks.values())] = [same.get(token, -1) for token in ranks]
        # Ids as text: first ids before "," and "|", then second ids before "," and ";".
        self.names = [f"{i}{end}" for size, ends in ((self.size, ",|"), (len(names), ",;")) for i in range(size) for end in ends]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of a text that starts with a space; none if they spell another text."""
        if any(category(character) == "Cn" for character in set(text)):
            # The libraries disagree about characters that Unicode has not assigned for long.
            first = self.library.encode(text, add_special_tokens=False).ids
        else:
            first = self.first.encode_ordinary(text)
        # The model itself puts a space before what it encodes.
        second = self.second.encode(text[1:]) if len(text) > 1 else [self.second.piece_to_id(SPACE)]
        if b"".join(map(self.second_bytes.__getitem__, second)) != text.encode():
            return None
        return np.array(first), np.array(second)

    def align(self, first: np.ndarray, second: np.ndarray) -> tuple[str, int, np.ndarray]:
        """The groups as text, how many there are, and a number for each link."""
        end, other_end = np.cumsum(self.first_length[first]), np.cumsum(self.second_length[second])
        # Between two successive ends of either side lie the same two tokens.
        ends = np.sort(np.concatenate((end, other_end)), kind="stable")
        ends = ends[np.diff(ends, append=-1) != 0]
        at, other = np.searchsorted(end, ends), np.searchsorted(other_end, ends)
        cut = (end[at] == ends) & (other_end[other] == ends)
        last, other_last = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
        last[at[cut]] = other_last[other[cut]] = 1
        group = np.concatenate((np.cumsum(last) - last, np.cumsum(other_last) - other_last))
        names = np.concatenate((2 * first + last, 2 * (self.size + second) + other_last))
        names = names[np.argsort(group, kind="stable")]
        links, linked = first[at], second[other]
        # A link to the token with the same bytes is known by its first id alone.
        links = np.where(self.same[links] == linked, links, (linked + 1) << 32 | links)
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1], int(last.sum()), links


_open: dict[int, Vocabularies] = {}


def _vocabularies(files: tuple[str, bytes]) -> Vocabularies:
    """Made once for each Python worker, kept from task to task."""
    key = hash(files)
    if key not in _open:
        _open.clear()
        _open[key] = Vocabularies(files)
    return _open[key]


def planes(values: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones: small numbers pack well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class Block:
    """The documents read since the last row was written."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.figures: list[tuple[int, int, int, int]] = []
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.characters = 0

    def add(self, text: str, vocabularies: Vocabularies) -> None:
        self.characters += len(text)
        digest = hashlib.sha256()
        figures = np.zeros(4, np.int64)
        links = []
        for stretch in stretches(f" {text}" if text else ""):
            ids = vocabularies.ids(stretch)
            if ids is None:
                links = []
                break
            groups, n_groups, found = vocabularies.align(*ids)
            digest.update((";" + groups if links else groups).encode())
            figures += (len(ids[0]), len(ids[1]), n_groups, len(found))
            links.append(found)
        self.figures.append(tuple(figures) if links else (0, 0, 0, 0))
        self.groups.append(digest.hexdigest() if links else "")
        found, times = np.unique(np.concatenate([np.zeros(0, np.int64), *links]), return_counts=True)
        self.links.append(found)
        self.times.append(times)

    def row(self, number: int, size: int, schema: pa.Schema) -> pa.RecordBatch:
        """The block as one row; ``size`` is that of the first vocabulary."""
        keys, at = np.unique(np.concatenate(self.links), return_inverse=True)
        docs = np.bincount(at, minlength=len(keys))
        alike = int(np.searchsorted(keys, size))
        vector = np.zeros(size, np.int64)
        vector[keys[:alike]] = docs[:alike]
        figures = np.array(self.figures, np.int64)
        values = {
            "block": number,
            "doc_id": pa.concat_arrays(self.ids),
            **{name: figures[:, i] for i, name in enumerate(FIGURES)},
            "groups_sha256": self.groups,
            "doc_links": planes(np.array([*map(len, self.links)])),
            # Places rise within a document, so their steps are small.
            "steps": planes(np.diff(at, prepend=0)),
            "times": planes(np.concatenate(self.times)),
            "alike": keys[:alike],
            "alike_docs": planes(vector),
            "pairs": keys[alike:],
            "pair_docs": docs[alike:],
        }
        return pa.RecordBatch.from_arrays([pa.array([values[f.name]], f.type) for f in schema], schema=schema)


def _blocks(docs: DataFrame, files: tuple[str, bytes], size: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType
    lists = {"doc_id": to_arrow_type(kind)} | dict.fromkeys(FIGURES, pa.int64()) | {"groups_sha256": pa.string()}
    schema = pa.schema(
        [("block", pa.int64())]
        + [(name, pa.list_(item)) for name, item in lists.items()]
        + [(name, pa.binary()) for name in ("doc_links", "steps", "times", "alike_docs")]
        + [(name, pa.list_(pa.int64())) for name in ("alike", "pairs", "pair_docs")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(files)
        number = TaskContext.get().partitionId() << 32
        block = Block()
        for batch in text_slices(batches):
            block.ids.append(batch.column(0))
            for text in utf8(batch.column(1)):
                block.add(text.decode(), vocabularies)
            if block.characters >= BLOCK_CHARACTERS:
                yield block.row(number, size, schema)
                number, block = number + 1, Block()
        if block.groups:
            yield block.row(number, size, schema)

    columns = [f"doc_id ARRAY<{kind.simpleString()}>", *(f"{name} ARRAY<BIGINT>" for name in FIGURES), "groups_sha256 ARRAY<STRING>"]
    columns += [f"{name} BINARY" for name in ("doc_links", "steps", "times", "alike_docs")]
    columns += [f"{name} ARRAY<BIGINT>" for name in ("alike", "pairs", "pair_docs")]
    return docs.select("doc_id", "text").mapInArrow(run, "block BIGINT, " + ", ".join(columns))


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up a task's vectors; its rows are the ids with a count."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data in batch.column(0).to_pylist():
            counts = from_planes(data)
            total = counts + total if len(total) else counts
    first = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"first": first, "docs": total[first]})


def alignment(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """One row for each row of ``docs``: ``(doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256)``.

    The texts are encoded with a space before them.  ``n_a`` and ``n_b`` are the
    tokens of either side.  The count of a pair of ids is the number of documents
    that link it; ``n_best`` are the links whose count is the highest of their first
    id, ``count_sum`` adds up the counts of all links.  ``groups_sha256`` is the hash
    of the groups, written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: all figures are 0 and the hash is empty.  Repeated rows
    count each.
    """
    size = Tokenizer.from_str(files[0]).get_vocab_size()
    blocks = materialize(_blocks(docs, files, size), "aligned")
    # At most one row for each id of the first vocabulary comes back here, twice.
    alike = np.zeros(size, np.int64)
    sums = blocks.select("alike_docs").mapInArrow(_vector_sums, "first BIGINT, docs BIGINT")
    for first, count in sums.groupBy("first").agg(F.sum("docs")).collect():
        alike[first] = count
    found = blocks.select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "found"))
    found = found.select("of_block", "at", F.col("found.pairs").alias("pair"), F.col("found.pair_docs").alias("docs"))
    totals = materialize(found.groupBy("pair").agg(F.sum("docs").alias("count")), "pairs")
    best = alike.copy()
    first_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    for first, count in totals.groupBy(first_id).agg(F.max("count")).collect():
        best[first] = max(best[first], count)
    answers = found.join(totals, "pair").select("of_block", "at", "count")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {name: left.column(name)[0] for name in left.column_names}
        same, pairs = (np.array(row[name].values, np.int64) for name in ("alike", "pairs"))
        counts = np.zeros(len(pairs), np.int64)
        counts[right.column("at").to_numpy()] = right.column("count").to_numpy()
        counts = np.concatenate((alike[same], counts))
        is_best = counts == best[np.concatenate((same, pairs & 0xFFFFFFFF))]
        links = from_planes(row["doc_links"].as_py())
        doc = np.repeat(np.arange(len(links)), links)
        # Steps back, to the first pair of a document, wrapped around.
        at = np.cumsum(from_planes(row["steps"].as_py())) & 0xFFFFFFFF
        times = from_planes(row["times"].as_py())
        sums = []
        for values in (times * is_best[at], times * counts[at]):
            total = np.zeros(len(links), np.int64)
            np.add.at(total, doc, values)
            sums.append(pa.array(total))
        plain = [row[name].values for name in ("doc_id", *FIGURES)]
        names = ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"]
        return pa.Table.from_arrays([*plain, *sums, row["groups_sha256"].values], names)

    blocks = blocks.drop("alike_docs", "pair_docs")
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        scored,
        f"doc_id {kind}, {', '.join(f'{name} BIGINT' for name in FIGURES)}, n_best BIGINT, count_sum BIGINT, groups_sha256 STRING",
    )
