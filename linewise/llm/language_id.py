"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over letters, with a single
space for everything between words.  The models share one table for each order:
a sorted array of n-gram hashes and, beside it, one row of log-probabilities
with a column for each language.  A text gets the language with the lowest
cross-entropy per character.  It is rejected when it has no letter or when its
cross-entropy is far above what that language's own texts have, by a limit that
is calibrated on excerpts left out of a first fit.

The models are fitted on the driver from a bounded sample: for each language,
``SAMPLE_DOCUMENTS`` documents with one excerpt of ``EXCERPT`` characters each.
Prediction reads whole texts.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from linewise.llm.corpus import add_from_text, unused

ORDER = 4
SAMPLE_DOCUMENTS = 500
EXCERPT = 2_000
# Characters scored at once.
BLOCK = 1 << 19
UNKNOWN = "und"
# Standard deviations above the mean cross-entropy that a text may always have.
REJECT_AT = 6.0
SPACE = np.uint64(32)
STEP = np.uint64(0x9E3779B97F4A7C15)
IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(text: str) -> np.ndarray:
    """Code points of the lower-case text, each run of non-letters as one space;
    a space first and last.  Empty if there is no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = IS_LETTER[codes]
    if not letter.any():
        return np.zeros(0, np.uint64)
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint64)
    return codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the n-grams of ``order`` characters, one for each place."""
    size = len(codes) - order + 1
    found = np.zeros(max(size, 0), np.uint64)
    for i in range(order):
        found = (found + codes[i : i + size]) * STEP
    return found ^ (found >> np.uint64(31))


class HashArray:
    """Sorted hashes with the place where each leading bit pattern begins."""

    def __init__(self, keys: np.ndarray):
        bits = max(1, len(keys).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.longest = int(np.diff(np.append(self.first, len(keys))).max())
        self.keys = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, its place or that of the next larger one, and whether it is there."""
        at = self.first[wanted >> self.shift]
        for _ in range(self.longest):
            at = at + (self.keys[at] < wanted)
        return at, self.keys[at] == wanted


class Models:
    """One Kneser-Ney model for each language, in common sorted hash arrays."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        count = len(self.languages)
        fitted = {name: [letters(t) for t in samples[name]] for name in self.languages}
        # Every other excerpt calibrates the rejection after a first fit without it.
        self._fit([fitted[name][::2] for name in self.languages])
        self.mean, self.spread, self.shuffled = np.zeros(count), np.zeros(count), np.zeros(count)
        for i, name in enumerate(self.languages):
            held = [codes for codes in fitted[name][1::2] if len(codes)] or [codes for codes in fitted[name] if len(codes)]
            sizes = np.array([len(codes) - 1 for codes in held] or [1])
            entropy = np.array([-self.total(codes)[i] for codes in held] or [0.0]) / sizes
            self.mean[i] = np.average(entropy, weights=sizes)
            # Standard deviation of a single character, from texts of all lengths.
            self.spread[i] = math.sqrt(np.mean((entropy - self.mean[i]) ** 2 * sizes))
            # Cross-entropy of the same letters in random order.  Other languages' letters don't count.
            _, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            share = times / max(times.sum(), 1)
            self.shuffled[i] = -np.sum(share * np.log(share))
        self._fit([fitted[name] for name in self.languages])

    def _fit(self, texts: list[list[np.ndarray]]) -> None:
        languages = len(texts)
        joined = [np.concatenate([np.zeros(0, np.uint64), *own]) for own in texts]
        alphabet = np.unique(np.concatenate([np.zeros(0, np.uint64), *joined]))
        self.unseen = np.full(languages, -math.log(len(alphabet) + 1))
        self.keys, self.values, self.context_keys, self.context_values = [], [], [], []
        for order in range(1, ORDER + 1):
            # Every n-gram of any language, and where its language has it first.
            own = [np.unique(grams(codes, order), return_index=True) for codes in joined]
            keys, pick = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in own)]), return_index=True)
            source = np.repeat(np.arange(languages), [len(k) for k, _ in own])[pick]
            place = np.concatenate([np.zeros(0, np.int64), *(p for _, p in own)])[pick]
            context, shorter = np.zeros((2, len(keys)), np.uint64)
            if order > 1:
                for i, codes in enumerate(joined):
                    rows = np.flatnonzero(source == i)
                    less = grams(codes, order - 1)
                    context[rows], shorter[rows] = less[place[rows]], less[place[rows] + 1]
            context_keys, context_of = np.unique(context, return_inverse=True)
            values = np.zeros((len(keys), languages), np.float32)
            back = np.zeros((len(context_keys), languages), np.float32)
            lower = np.exp(self._stored(shorter, order - 1) if order > 1 else np.tile(self.unseen, (len(keys), 1)))
            for i, codes in enumerate(joined):
                times = self._counts(codes, order, keys)
                once, twice = np.count_nonzero(times == 1), np.count_nonzero(times == 2)
                discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
                total = np.bincount(context_of, times, len(context_keys))
                kinds = np.bincount(context_of, times > 0, len(context_keys))
                weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                direct = np.maximum(times - discount, 0) / np.maximum(total[context_of], 1)
                values[:, i] = np.log(direct + weight[context_of] * lower[:, i])
                back[:, i] = np.log(weight)
            self.keys.append(HashArray(keys))
            self.values.append(values)
            self.context_keys.append(HashArray(context_keys))
            self.context_values.append(back)

    @staticmethod
    def _counts(codes: np.ndarray, order: int, keys: np.ndarray) -> np.ndarray:
        """How often each key occurs; below the highest order, after how many
        different characters."""
        found = grams(codes, order)
        if order < ORDER:
            _, first = np.unique(grams(codes, order + 1), return_index=True)
            found = found[first + 1]
        seen, times = np.unique(found, return_counts=True)
        counts = np.zeros(len(keys))
        counts[np.searchsorted(keys, seen)] = times
        return counts

    def _stored(self, wanted: np.ndarray, order: int) -> np.ndarray:
        return self.values[order - 1][self.keys[order - 1].find(wanted)[0]]

    def total(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of all characters but the first, by language."""
        total = np.zeros(len(self.languages))
        places = np.arange(1, len(codes))
        for order in range(ORDER, 0, -1):
            # The first characters have no room for the longer n-grams before them.
            early, places = places[places < order - 1], places[places >= order - 1]
            at, there = self.keys[order - 1].find(grams(codes, order)[places - (order - 1)])
            total += self.values[order - 1][at[there]].sum(axis=0, dtype=np.float64)
            places = places[~there]
            if len(places):
                context = grams(codes, order - 1)[places - (order - 1)] if order > 1 else np.zeros(len(places), np.uint64)
                at, there = self.context_keys[order - 1].find(context)
                total += self.context_values[order - 1][at[there]].sum(axis=0, dtype=np.float64)
            places = np.concatenate((early, places))
        return total + len(places) * self.unseen

    def predict(self, text: str | None) -> dict:
        """``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` of a text."""
        codes = letters(text or "")
        if not len(codes) or not self.languages:
            return {"lang_pred": UNKNOWN, "score": 0.0, "cross_entropy": None, "rejected": True}
        total = np.zeros(len(self.languages))
        for low in range(0, len(codes) - 1, BLOCK):
            total += self.total(codes[low : low + BLOCK + 1])
        size = len(codes) - 1
        best = int(np.argmax(total))
        entropy = -total[best] / size
        # Half of the way from the language's own texts to its letters in random order.
        strange = (self.shuffled[best] - self.mean[best]) / 2
        limit = self.mean[best] + max(REJECT_AT * self.spread[best] / math.sqrt(size), strange)
        # Neighbouring characters share their n-grams: ORDER of them count as one observation.
        return {
            "lang_pred": self.languages[best],
            "score": float(1 / np.exp((total - total[best]) / ORDER).sum()),
            "cross_entropy": float(entropy),
            "rejected": bool(entropy > limit),
        }


def sample(docs: DataFrame, language: str = "lang") -> dict[str, list[str]]:
    """Excerpts by language, at most ``SAMPLE_DOCUMENTS`` of ``EXCERPT`` characters."""
    order = Window.partitionBy("name").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.select("doc_id", F.col(language).alias("name"), "text").where("doc_id is not null and name is not null")
    chosen = (
        labelled.select("doc_id", "name")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .select("doc_id")
        .distinct()
    )
    places = F.greatest(F.length("text") - (EXCERPT - 1), F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id"), places) + 1).cast("int")
    excerpt = F.substring("text", start, F.lit(EXCERPT)).alias("excerpt")
    found: dict[str, list[str]] = defaultdict(list)
    excerpts = labelled.join(F.broadcast(chosen), "doc_id").select("doc_id", "name", excerpt)
    # Ids may repeat, so the excerpts are limited too.
    again = F.row_number().over(order.orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt"))
    excerpts = excerpts.withColumn("rank", again).where(F.col("rank") <= SAMPLE_DOCUMENTS)
    for name, text in excerpts.select("name", "excerpt").toLocalIterator():
        found[name].append(text or "")
    return {name: sorted(texts) for name, texts in found.items()}


KIND = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("cross_entropy", DoubleType()),
        StructField("rejected", BooleanType()),
    ]
)


def identify(docs: DataFrame, training: Column | None = None, language: str = "lang", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``: ``lang_pred``, ``score`` (the
    posterior share of that language), ``cross_entropy`` and ``rejected``.

    Learns from the rows where ``training`` holds and the language is known.
    Every row stays, repeated ones too.  A text that is null or has no letter
    is ``und`` with score 0 and rejected, and so is every text if nothing could
    be learned.
    """
    models = Models(sample(docs if training is None else docs.where(training), language))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return add_from_text(docs, name, KIND, lambda texts: [shared.value.predict(text) for text in texts])


def keep_identified(docs: DataFrame, language: str = "lang") -> DataFrame:
    """``docs`` without the documents that language identification rejects."""
    name = unused(docs, "language")
    return identify(docs, language=language, name=name).where(~F.col(f"{name}.rejected")).drop(name)
