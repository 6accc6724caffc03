"""Scoring texts with a word language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the
word before it, how often it occurs at all, and the same for every word.  The
weights depend on how often the word before was seen, and are learned by
expectation-maximisation on held-out counts: each word of a fold of the
training texts is scored as if it had been left out of the counts.

Counting follows the corpus, whatever its size.  Documents are dealt into
chunks of about ``CHUNK_CHARACTERS``.  A chunk reduces its words and word pairs
to sorted arrays of distinct hashes with their counts, cut by hash range into
shards.  A shard adds up the counts of all chunks and answers each with the
totals in the same order.  So a frequent word is one entry for each chunk, and
no task holds more than its chunk or its shard.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.corpus import utf8
from linewise.operators.materialize import materialize

CHUNK_CHARACTERS = 12_000_000
END = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
# One in so many training documents tunes the weights.
TUNING_FOLDS = 6
ROUNDS = 60
# Half-octave steps in which probabilities are told apart while tuning.
STEPS = 2


def tokens(text: bytes) -> np.ndarray:
    """Hashes of a text's words, ASCII letters in lower case, and of its end."""
    words = text.lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    found[-1] = END
    return found


class Chunk:
    """The words and word pairs of some documents, as places in sorted arrays."""

    def __init__(self, table: pa.Table):
        texts = [tokens(text) for text in utf8(table.column("text").combine_chunks())]
        words = np.concatenate([np.zeros(0, np.uint64), *texts])
        self.starts = np.cumsum([0, *map(len, texts)])
        before = np.roll(words, 1)
        before[self.starts[:-1]] = END
        self.training = np.repeat(table.column("training").to_numpy(), np.diff(self.starts))
        pairs = (before * PAIR ^ (words >> HALF | words << HALF)) * PAIR
        pairs ^= pairs >> HALF
        self.words, self.word_at = np.unique(words, return_inverse=True)
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)
        self.before_at = np.roll(self.word_at, 1)
        self.before_at[self.starts[:-1]] = np.searchsorted(self.words, END)

    def requests(self, chunk: int, shards: int) -> pa.Table:
        """A row for each shard with a part in this chunk: its part of the arrays, with training counts."""
        columns: dict[str, list] = {"shard": list(range(shards)), "chunk": [chunk] * shards}
        for name, keys, at in (("word", self.words, self.word_at), ("pair", self.pairs, self.pair_at)):
            counts = np.bincount(at[self.training], minlength=len(keys)).astype("<u4")
            # The leading half of a hash, scaled to the number of shards.
            cuts = np.searchsorted((keys >> HALF) * np.uint64(shards) >> HALF, np.arange(shards + 1))
            for part, values in (("keys", keys), ("counts", counts)):
                columns[f"{name}_{part}"] = [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        # With many chunks most shards get nothing from one of them.
        return pa.table(columns, REQUEST).filter((pc.field("word_keys") != b"") | (pc.field("pair_keys") != b""))

    def totals(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts of each token, of the word before it, and of the pair."""
        answers = answers.sort_by("shard")
        word, pair = (
            np.frombuffer(b"".join(answers.column(name).to_pylist()), "<u8").astype(np.float64)
            for name in ("word_counts", "pair_counts")
        )
        return word[self.word_at], word[self.before_at], pair[self.pair_at]


REQUEST = pa.schema(
    [
        ("shard", pa.int32()),
        ("chunk", pa.int32()),
        ("word_keys", pa.binary()),
        ("word_counts", pa.binary()),
        ("pair_keys", pa.binary()),
        ("pair_counts", pa.binary()),
    ]
)
REQUEST_SQL = (
    "shard INT, chunk INT, word_keys BINARY, word_counts BINARY, pair_keys BINARY, pair_counts BINARY"
)
ANSWER_SQL = "shard INT, chunk INT, word_counts BINARY, pair_counts BINARY, tokens BIGINT, vocabulary BIGINT"


def _answer(requests: pa.Table) -> pa.Table:
    """Adds up a shard's counts and gives each chunk the totals of its keys."""
    out: dict[str, list] = {"shard": requests.column("shard").to_pylist(), "chunk": requests.column("chunk").to_pylist()}
    totals = {}
    for name in ("word", "pair"):
        blobs = requests.column(f"{name}_keys").to_pylist()
        keys, place = np.unique(np.frombuffer(b"".join(blobs), np.uint64), return_inverse=True)
        counts = np.frombuffer(b"".join(requests.column(f"{name}_counts").to_pylist()), "<u4")
        totals[name] = np.bincount(place, counts, len(keys)).astype("<u8")
        ends = np.cumsum([0, *(len(blob) // 8 for blob in blobs)])
        out[f"{name}_counts"] = [totals[name][place[a:b]].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
    # The shard's own figures stand in its first row only.
    rest = [0] * (requests.num_rows - 1)
    out["tokens"] = [int(totals["word"].sum()), *rest]
    out["vocabulary"] = [int(np.count_nonzero(totals["word"])), *rest]
    return pa.table(out, ANSWER)


ANSWER = pa.schema(
    [
        ("shard", pa.int32()),
        ("chunk", pa.int32()),
        ("word_counts", pa.binary()),
        ("pair_counts", pa.binary()),
        ("tokens", pa.int64()),
        ("vocabulary", pa.int64()),
    ]
)


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency: 0 for none, then by powers of two."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _tally(left: pa.Table, answers: pa.Table, size: int, vocabulary: int) -> pa.Table:
    """How often each kind of held-out token occurs: the context's bucket, and
    the two estimates in steps above the uniform one (-1: zero)."""
    chunk = Chunk(left)
    word, before, pair = (np.maximum(c - 1, 0)[chunk.training] for c in chunk.totals(answers))

    def steps(estimate: np.ndarray) -> np.ndarray:
        ratio = np.log2(np.maximum(estimate, 1e-300) * (vocabulary + 1)) * STEPS
        return np.where(estimate > 0, np.rint(ratio) + 100 * STEPS, -1).astype(np.int64)

    kinds = np.column_stack((_bucket(before), steps(pair / np.maximum(before, 1)), steps(word / max(size - 1, 1))))
    kinds, times = np.unique(kinds, axis=0, return_counts=True)
    return pa.table({"bucket": kinds[:, 0], "pair": kinds[:, 1], "word": kinds[:, 2], "n": times})


def mixture(kinds: np.ndarray) -> np.ndarray:
    """Weights (pair, word, uniform) by context bucket, from rows (bucket, pair
    step, word step, times), by expectation-maximisation."""
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    for bucket in np.unique(kinds[:, 0]) if len(kinds) else ():
        own = kinds[kinds[:, 0] == bucket]
        ratio = np.where(own[:, 1:3] >= 0, 2.0 ** (own[:, 1:3] / STEPS - 100), 0.0)
        parts = np.column_stack((ratio, np.ones(len(own))))
        mix, times = np.full(3, 1 / 3), own[:, 3].astype(np.float64)
        for _ in range(ROUNDS):
            share = parts * mix
            share /= share.sum(axis=1, keepdims=True)
            # One more token for each estimate keeps all weights above zero.
            mix = (share * times[:, None]).sum(axis=0) + 1
            mix /= mix.sum()
        weights[int(bucket)] = mix
    return weights


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each row of ``docs``: ``(doc_id, training, n_tokens, n_known,
    train_tokens, vocabulary, base_score, score)``.

    Learns from the rows where ``training`` holds.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with one added
    to every count.  Tokens are the words and the text's end; a null or empty text
    has the end alone.  Repeated rows are scored and counted each.  With nothing
    to learn from, every word has probability 1.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    characters = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    chunks = math.ceil(characters / CHUNK_CHARACTERS / TUNING_FOLDS) * TUNING_FOLDS or 1
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chunks)
    # Tuning documents have chunks of their own, numbered from ``chunks`` on.
    spread = F.xxhash64("doc_id", "text")
    tuning = F.col("training") & (F.pmod(F.shiftright(spread, 20), F.lit(TUNING_FOLDS)) == 0)
    tuning_chunks = max(chunks // TUNING_FOLDS, 1)
    docs = docs.withColumn(
        "chunk",
        F.when(tuning, F.pmod(spread, F.lit(tuning_chunks)) + chunks).otherwise(F.pmod(spread, F.lit(chunks))).cast("int"),
    )

    def request(key: tuple, table: pa.Table) -> pa.Table:
        return Chunk(table).requests(key[0].as_py(), shards)

    requests = docs.groupBy("chunk").applyInArrow(request, REQUEST_SQL)
    answers = materialize(requests.groupBy("shard").applyInArrow(_answer, ANSWER_SQL), "counts")
    size, vocabulary = (value or 0 for value in answers.agg(F.sum("tokens"), F.sum("vocabulary")).first())
    answers = answers.drop("tokens", "vocabulary").groupBy("chunk")

    held = docs.where(F.col("chunk") >= chunks).groupBy("chunk").cogroup(answers)
    kinds = held.applyInArrow(
        lambda left, right: _tally(left, right, size, vocabulary) if left.num_rows else TALLY.empty_table(),
        "bucket BIGINT, pair BIGINT, word BIGINT, n BIGINT",
    )
    # A few thousand kinds at most: buckets and steps are logarithmic.
    kinds = kinds.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = mixture(np.array(kinds, np.int64).reshape(-1, 4)) if size else np.tile([0.0, 0.0, 1.0], (64, 1))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = Chunk(left)
        word, before, pair = chunk.totals(right)
        mix = weights[_bucket(before)]
        model = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(size, 1) + mix[:, 2] / (vocabulary + 1)
        first = chunk.starts[:-1]
        rows = left.num_rows

        def add(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first)

        return pa.table(
            {
                "doc_id": left.column("doc_id"),
                "training": left.column("training"),
                "n_tokens": np.diff(chunk.starts),
                "n_known": add((word > 0).astype(np.int64)),
                "train_tokens": np.full(rows, size),
                "vocabulary": np.full(rows, vocabulary),
                "base_score": add(np.log10((word + 1) / (size + vocabulary + 1))),
                "score": add(np.log10(model)),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("chunk").cogroup(answers).applyInArrow(
        scored,
        f"doc_id {kind}, training BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
        "vocabulary BIGINT, base_score DOUBLE, score DOUBLE",
    )


TALLY = pa.schema([(name, pa.int64()) for name in ("bucket", "pair", "word", "n")])
