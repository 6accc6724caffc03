"""Text quality by compression.

Two Zstandard dictionaries are trained, one on good and one on bad texts.  A
text is cut into blocks, each block is compressed with either dictionary, and
the difference of the total sizes per byte of text says which kind it
resembles.  A logistic curve, fitted on labelled texts that the dictionaries
have not seen, turns the difference into the probability of a good text.  It
also looks at how far the text shrinks at all: text that repeats itself shrinks
to nothing with either dictionary and shows no difference.

Dictionaries and curve come from a bounded sample: ``SAMPLE_DOCUMENTS`` labelled
documents of each kind with one excerpt of ``EXCERPT`` characters each.
Scoring reads whole texts.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linewise.llm.corpus import add_from_text

SAMPLE_DOCUMENTS = 3_000
EXCERPT = 4_000
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 4_000
LEVEL = 3
# Bytes added to a text's size, so that a few words can't give an extreme difference.
STEADY_BYTES = 50


def _dictionary(texts: list[str]) -> bytes:
    samples = [text.encode("utf-8", "replace") for text in texts if text]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few samples to train on: the texts themselves serve as dictionary.
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


class Classifier:
    """Scores texts from 0 (bad) to 1 (good)."""

    def __init__(self, good: list[str], bad: list[str]):
        self.dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
        self.weights = np.zeros(3)
        if good[1::2] and bad[1::2]:
            rows = np.array([self.features(text) for text in good[1::2] + bad[1::2]])
            self._calibrate(rows, np.arange(len(rows)) < len(good[1::2]))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
        return [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None, **options)
            for d in self.dictionaries
        ]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Bytes that the good dictionary saves over the bad one, per byte of
        text; log of the smaller size per byte; 1."""
        data = (text or "").encode("utf-8", "replace")
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(block)) for block in blocks) for c in self.compressors)
        size = len(data) + STEADY_BYTES
        return (bad - good) / size, math.log((min(good, bad) + STEADY_BYTES) / size), 1.0

    def _calibrate(self, rows: np.ndarray, good: np.ndarray) -> None:
        """Logistic regression by Newton's method, with a light pull to zero."""
        scale = np.abs(rows).mean(axis=0) + 1e-9
        rows, weights = rows / scale, np.zeros(3)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            gradient = rows.T @ (good - p) - 0.01 * weights
            step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + 0.01 * np.eye(3), gradient)
            weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-9:
                break
        self.weights = weights / scale

    def score(self, text: str | None) -> dict:
        features = self.features(text)
        level = float(np.clip(self.weights @ features, -30, 30))
        return {"score": 1 / (1 + math.exp(-level)), "difference": features[0]}


KIND = StructType([StructField("score", DoubleType()), StructField("difference", DoubleType())])


def train(docs: DataFrame, labels: DataFrame, training: Column | None = None) -> Classifier:
    """A classifier from labelled documents where ``training`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); other values,
    and documents without a text, are left out.
    """
    texts: list[list[str]] = []
    places = F.greatest(F.length("text") - (EXCERPT - 1), F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id"), places) + 1).cast("int")
    for quality in (1, 0):
        own = labels.where(F.col("quality") == quality).select("doc_id").where("doc_id is not null")
        own = own if training is None else own.where(training)
        chosen = own.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        rows = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen), "doc_id")
        excerpts = rows.select("doc_id", F.substring("text", start, F.lit(EXCERPT)).alias("text"))
        # Ids may repeat, so the texts are limited too.
        found = excerpts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)
        texts.append([row.text for row in found.toLocalIterator()])
    return Classifier(*texts)


def classify(docs: DataFrame, classifier: Classifier, name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: ``score`` (0 to 1, higher is
    better) and ``difference``.

    Every row stays.  Null and empty texts have difference 0 and its score; if
    either kind had no labelled text, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    return add_from_text(docs, name, KIND, lambda texts: [shared.value.score(text) for text in texts])
