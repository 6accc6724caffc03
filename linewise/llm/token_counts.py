"""Counting tokens without encoding every text.

The number of tokens of a text is the sum over its pre-tokens.  Two tiers give
the length of a pre-token: a table of frequent ones, made once and sent to all
tasks, and a cache in each Python worker for the rest, which are encoded when
first met.  Texts are counted where they lie; no pre-token is shuffled.

The table needs no pass over the corpus.  A byte-pair vocabulary is a list of
frequent strings, since frequency is what merges were made by.  So the table holds
every word of the vocabulary, with and without the space before it, as it stands
and capitalised.  Its size is bounded by the vocabulary's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from linewise.llm.byte_tokens import ByteTokens, stretches
from linewise.llm.corpus import extended, text_slices, utf8

CACHED_PIECES = 500_000


def byte_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def frequent_lengths(tokenizer: str) -> tuple[str, bytes]:
    """Frequent pre-tokens, joined by line ends, and their lengths in tokens."""
    tokens = ByteTokens(tokenizer)
    size = tokens.tokenizer.get_vocab_size()
    words = {tokens.tokenizer.decode([token], skip_special_tokens=False).strip() for token in range(size)}
    words |= {word.capitalize() for word in words}
    pieces = [piece for word in sorted(words) for piece in (word, f" {word}") if tokens.split(piece) == [piece] and word]
    return "\n".join(pieces), bytes(min(len(tokens.ids(piece)), 255) for piece in pieces)


class Lengths(dict):
    """Tokens of each pre-token: the frequent ones, and those met so far."""

    def __init__(self, tokenizer: str, frequent: tuple[str, bytes]):
        self.frequent = dict(zip(frequent[0].split("\n"), frequent[1], strict=True))
        super().__init__(self.frequent)
        self.tokens = ByteTokens(tokenizer)
        added = self.tokens.tokenizer.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip or token.single_word for token in added):
            raise ValueError("special tokens that depend on the text around them are not supported")
        # Longest first, as none may be cut short by another.
        names = sorted((token.content for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        self[piece] = found = len(self.tokens.ids(piece))
        return found

    def of(self, text: str) -> int:
        """Tokens of a text; a special token's name counts as that one token."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            for stretch in stretches(part):
                total += sum(map(self.__getitem__, self.tokens.split(stretch)))
                if len(self) > len(self.frequent) + CACHED_PIECES:
                    self.clear()
                    self.update(self.frequent)
        return total


_open: dict[int, Lengths] = {}


def _lengths(tokenizer: str, frequent: tuple[str, bytes]) -> Lengths:
    """One cache for each Python worker, kept from task to task."""
    key = hash(tokenizer)
    if key not in _open:
        _open.clear()
        _open[key] = Lengths(tokenizer, frequent)
    return _open[key]


def count_tokens(docs: DataFrame, tokenizer: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with a BIGINT column ``name``: the tokens of ``text``.

    Counts are those of the tokenizer's library without begin or end tokens.  Null
    and empty texts have none.  Every row is counted, repeated ones too.  ``name``
    must be free (``corpus.unused`` finds such a name).
    """
    frequent = frequent_lengths(tokenizer)
    at = docs.columns.index("text")
    names = [*docs.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer, frequent)
        for batch in text_slices(batches):
            found = [lengths.of(text.decode()) for text in utf8(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names)

    return docs.mapInArrow(run, extended(docs.schema, **{name: LongType()}))
