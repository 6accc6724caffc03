"""Replacing personal data by surrogates that look like the original.

E-mail addresses, phone and card numbers, IP addresses, access tokens and names
after a title are replaced, and so are all other mentions of these names in the
same document.  A surrogate depends on a secret key and the value alone, so the
same person or number gets the same surrogate in every document.

Structured values are moved by a keyed one-to-one mapping within their own
format: digits stay digits, letters keep their script and case, a card number
keeps its check digit right or wrong.  A long number is one of a card if its check
digit is right, or if it is written in fours; others, such as times, stay.  Different values therefore never share
a surrogate, and no value is its own.  Names are built from syllables.  A first
name that has titles of one gender somewhere in the corpus gets an ending of that
gender everywhere, also after a title like Dr; all others get a neutral one.  Before the texts are rewritten, all
distinct names of the corpus are checked, and syllables are added until no two
names share a surrogate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from linewise.llm.corpus import add_from_text, unused
from linewise.operators.materialize import materialize

FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
NEUTRAL = ("Dr", "Prof")
TITLES = "|".join(FEMALE + MALE + NEUTRAL)
CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁ]"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-Яа-яЁё'-]"
# A possessive 's is not part of the name.
WORD = rf"{CAPITAL}(?:(?!'[sS](?!{LETTER})){LETTER})+"
NAME = rf"\b({TITLES})\b(\.? )({WORD})( {WORD})?"

# The part before the @ has at most 64 characters; the limit keeps long runs of letters cheap.
EMAIL = re.compile(r"[\w.%+-]{1,64}@(?:[\w-]+\.)+[^\W\d_]{2,}")
TOKEN = re.compile(
    r"""(?i)\b(?:((?:token|secret|password|passwd|api[_-]?key)["']?\s*[:=]\s*["']?)([^\s"'<>]{6,})|([0-9a-f]{32,})\b)"""
)
# The look at the first character passes over most of a text at once.
NUMBER = re.compile(
    r"(?=[\d+(])(?:(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?\(?|\()\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w.-])\d{3}(?P<gap>[.-])\d{3}(?P=gap)\d{4}(?![\w-]))"
    r"|(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))"
    r"|(?P<id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])))"
)
IN_FOURS = re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}")
PERSON = re.compile(NAME)
MENTION = re.compile(rf"(?<![\w'-]){WORD}")

# Letters that may stand for each other, by script; upper case follows the lower.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
PLACE = {letter: (alphabet, i) for alphabet in ALPHABETS for i, letter in enumerate(alphabet)}
HEX = {letter: ("0123456789abcdef", i) for i, letter in enumerate("0123456789abcdef")}
SYLLABLES = {
    "latin": ("ba de fi go lu ma ne pi ro su ta ve wi zo ka le", ("na", "no", "ner")),
    "cyrillic": ("ба де фи го лу ма не пи ро су та ве зи жо ка ле", ("на", "но", "нер")),
}
# Place of the neutral ending.
NO_GENDER = 2
ROUNDS = 6
# Characters moved together; a keyed number has bits enough for half of them.
BLOCK = 64


class Surrogates:
    """The keyed mappings.  ``syllables`` is the length of a name's surrogate."""

    def __init__(self, key: bytes, syllables: int = 3):
        self.key, self.syllables = key, syllables

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key, digest_size=32).digest())

    def _move(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``; one-to-one and never the number itself.

        A keyed shuffle of the numbers (a Feistel network, repeated while it
        leaves the range), one step on in the shuffled order, and back.
        """
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1

        def shuffle(number: int, order: range) -> int:
            while True:
                left, right = number >> half, number & mask
                for turn in order:
                    if order.step > 0:
                        left, right = right, left ^ self._number(kind, size, turn, right) & mask
                    else:
                        left, right = right ^ self._number(kind, size, turn, left) & mask, left
                number = left << half | right
                if number < size:
                    return number

        return shuffle((shuffle(value, range(ROUNDS)) + 1) % size, range(ROUNDS - 1, -1, -1))

    def in_format(self, text: str, kind: str, places: dict = PLACE) -> str:
        """``text`` with its letters and digits moved within their alphabets.

        A long text is moved block by block.  How a block moves depends on the
        blocks before it, so the whole stays one-to-one.
        """
        out = []
        for start in range(0, len(text), BLOCK):
            block = text[start : start + BLOCK]
            out.append(self._block(block, kind, places))
            kind = f"{kind[:16]}{self._number(kind, block.lower())}"
        return "".join(out)

    def _block(self, text: str, kind: str, places: dict) -> str:
        lower = [letter.lower() for letter in text]
        value, size = 0, 1
        for letter in lower:
            if letter in places:
                alphabet, i = places[letter]
                value, size = value * len(alphabet) + i, size * len(alphabet)
        if size == 1:
            return text
        shape = "".join(places[c][0][0] if c in places else c for c in lower)
        value = self._move(value, size, kind + shape if kind != "phone" else kind)
        out = []
        for letter in reversed(text):
            if letter.lower() in places:
                value, i = divmod(value, len(places[letter.lower()][0]))
                new = places[letter.lower()][0][i]
                out.append(new.upper() if letter.isupper() else new)
            else:
                out.append(letter)
        return "".join(reversed(out))

    def email(self, found: re.Match) -> str:
        name, _, ending = found[0].rpartition(".")
        return f"{self.in_format(name, 'email')}.{ending}"

    def token(self, found: re.Match) -> str:
        value = found[2] or found[3]
        places = HEX if all(c in HEX for c in value.lower()) else PLACE
        return (found[1] or "") + self.in_format(value, "token", places)

    def number(self, found: re.Match) -> str | None:
        text = found[0]
        if found["ip"]:
            parts = [int(part) for part in text.split(".")]
            moved = self._move(int.from_bytes(bytes(parts)), 1 << 32, "ip")
            return ".".join(map(str, moved.to_bytes(4)))
        if found["card"]:
            return self._card(text)
        if found["phone"]:
            country = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
            return country + self.in_format(text[len(country) :], "phone")
        return self.in_format(text, "id")

    def _card(self, text: str) -> str | None:
        """Keeps the first digit, and how far the last one is from the check digit."""
        digits = re.sub(r"\D", "", text)
        off = int(digits[-1]) - _check_digit(digits[:-1])
        if off and not IN_FOURS.fullmatch(text):
            return None
        body = digits[0] + self.in_format(digits[1:-1], "card")
        new = iter(body + str((_check_digit(body) + off) % 10))
        return re.sub(r"\d", lambda _: next(new), text)

    def name(self, word: str, gender: int | None = None) -> str:
        """A name in the word's script, with the ending of its gender."""
        parts, endings = SYLLABLES["cyrillic" if "А" <= word[0].upper() <= "я" or word[0] in "Ёё" else "latin"]
        choice, number = parts.split(), self._number("name", word.lower())
        syllables = []
        for _ in range(self.syllables):
            number, i = divmod(number, len(choice))
            syllables.append(choice[i])
        made = "".join(syllables) + endings[NO_GENDER if gender is None else gender]
        return made.upper() if word.isupper() else made.capitalize()

    def _steps(self, text: str, genders: dict[str, int]) -> Iterator[tuple[re.Pattern, Callable]]:
        """What to replace, in order.  The last step looks for the names that the one before it found."""
        people: list[re.Match] = []

        def name(word: str) -> str:
            return self.name(word, genders.get(word.lower()))

        def person(found: re.Match) -> str:
            people.append(found)
            title, gap, first, last = found.groups()
            return f"{title}{gap}{name(first)}" + (f" {name(last[1:])}" if last else "")

        if "@" in text:
            yield EMAIL, self.email
        yield TOKEN, self.token
        yield NUMBER, self.number
        yield PERSON, person
        if names := _names(text, people):
            yield MENTION, lambda found: name(found[0]) if found[0].lower() in names else None

    def rewrite(self, text: str | None, genders: dict[str, int] | None = None) -> dict:
        """The text with surrogates, and how many values were replaced.

        ``genders`` has those of the text's names that have one, in lower case.
        """
        if not text:
            return {"text": text, "replaced": 0}
        total = 0
        # Text and surrogates in turn, so that later patterns don't see surrogates.
        pieces = [text]
        for pattern, replace in self._steps(text, genders or {}):
            out: list[str] = []
            for i, piece in enumerate(pieces):
                if i % 2:
                    out.append(piece)
                    continue
                end = 0
                for found in pattern.finditer(piece):
                    new = replace(found)
                    if new is None:
                        continue
                    out += [piece[end : found.start()], new]
                    end = found.end()
                    total += 1
                out.append(piece[end:])
            pieces = out
        return {"text": "".join(pieces), "replaced": total}


def _check_digit(digits: str) -> int:
    """The last digit that makes a card number valid (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _names(text: str, people: list[re.Match]) -> set[str]:
    """Names of the ``people`` found after a title, in lower case, to look for in the rest of the text.

    A word that the text has at least as often without a capital is an ordinary one that
    followed an abbreviation, such as "The" in "Elm Dr. The house".
    """
    names = {word.strip().lower() for found in people for word in found.groups()[2:] if word}
    if not names:
        return names
    small, capital = Counter(), Counter()
    for word in re.findall(r"\w[\w'-]*", text):
        (small if word[0].islower() else capital)[word.lower().removesuffix("'s")] += 1
    return {name for name in names if small[name] < capital[name]}


def people(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The names that follow a title: ``(document, name)`` with a hash of the text,
    and ``(name, gender)``, each name once and in lower case.

    A name has the gender of its titles, and none if they disagree.
    """

    @F.udf("array<struct<name:string,gender:int>>", useArrow=False)
    def parts(person: str) -> list[tuple[str, int | None]]:
        title, _, first, last = PERSON.match(person).groups()
        if last is None:
            return [(first.lower(), None)]
        gender = 0 if title in FEMALE else 1 if title in MALE else None
        return [(first.lower(), gender), (last[1:].lower(), None)]

    found = F.explode(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)))
    persons = docs.select(F.xxhash64("text").alias("document"), found.alias("person")).distinct()
    mentions = materialize(persons.select("document", F.inline(parts("person")).alias("name", "gender")), "people")
    same = F.min("gender") == F.max("gender")
    names = mentions.groupBy("name").agg(F.when(same, F.min("gender")).alias("gender"))
    return mentions.select("document", "name"), materialize(names, "names")


def unique_names(names: DataFrame, key: bytes) -> Surrogates:
    """Mappings under which no two of the ``names`` share a surrogate."""
    syllables = 3
    while True:
        made = Surrogates(key, syllables)
        surrogate = F.udf(lambda name, gender, made=made: made.name(name, gender).lower(), "string", useArrow=False)
        shared = names.select("name", surrogate("name", "gender").alias("surrogate")).groupBy("surrogate")
        if shared.agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a <> b").isEmpty():
            return made
        syllables += 1


KIND = StructType([StructField("text", StringType()), StructField("replaced", IntegerType())])


def replace_personal_data(docs: DataFrame, key: bytes, replaced: str = "replaced") -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``replaced`` with their number.

    Every row and all other columns stay.  Null texts stay null.  Texts without
    personal data are unchanged.
    """
    mentions, names = people(docs)
    made = unique_names(names, key)
    # Stored, so that its size decides whether it is sent to all tasks or joined by shuffling.
    gendered = mentions.join(names.where("gender is not null"), "name").groupBy("document")
    known = materialize(gendered.agg(F.map_from_entries(F.collect_set(F.struct("name", "gender"))).alias("genders")), "genders")
    document, genders, rewritten = (unused(docs, name) for name in ("document", "genders", "rewritten"))
    known = known.toDF(document, genders)
    joined = docs.join(known, F.xxhash64(docs["text"]) == known[document], "left").drop(document)

    def rewrite(texts: list[str | None], genders: list[list[tuple[str, int]] | None]) -> list[dict]:
        return [made.rewrite(text, own and dict(own)) for text, own in zip(texts, genders, strict=True)]

    found = add_from_text(joined, rewritten, KIND, rewrite, genders)
    columns = [F.col(f"{rewritten}.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != replaced]
    return found.select(*columns, F.col(f"{rewritten}.replaced").alias(replaced))
