"""Byte-level byte-pair tokenizers, applied one pre-token at a time.

Such a tokenizer first splits a text into pre-tokens (a word with the space before
it, a number, a run of symbols) and then merges bytes within each.  So a text's
tokens are those of its pre-tokens, and what is known about a pre-token can be
looked up wherever it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The split pattern of byte-level vocabularies.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No pre-token goes on over such a space.
GAP = regex.compile(r"(?<=\S) ")
STRETCH_CHARACTERS = 1_000_000


def stretches(text: str, size: int = STRETCH_CHARACTERS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut between pre-tokens."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


class ByteTokens:
    """A byte-level tokenizer made from the text of its JSON file.

    It must neither normalise texts nor put a space before them.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self._letters = ByteLevel(add_prefix_space=False, use_regex=False)
        if self.tokenizer.normalizer or [t for _, t in self._split_by_library("a")] != ["a"]:
            raise ValueError("the tokenizer changes texts before it splits them")

    def _split_by_library(self, text: str) -> list[tuple[int, str]]:
        return [(start, text[start:end]) for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(self, text: str) -> list[str]:
        """The text's pre-tokens."""
        # The libraries disagree about characters that Unicode has not assigned for long.
        if any(category(character) == "Cn" for character in set(text)):
            return [piece for _, piece in self._split_by_library(text)]
        return PRE_TOKENS.findall(text)

    def ids(self, piece: str) -> list[int]:
        """Token ids of one pre-token."""
        letters = piece if piece.isascii() and piece.isalnum() else self._letters.pre_tokenize_str(piece)[0][0]
        return [token.id for token in self.tokenizer.model.tokenize(letters)]
