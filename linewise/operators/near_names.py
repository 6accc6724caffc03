"""Finding the name that was probably meant by a rare, slightly different one.

Comparing all names with each other would square their number.  Instead each name
is filed under keys such that two names within the distance share at least one:

* Short names under everything that is left of them after deleting up to
  ``MAX_EDITS`` characters.
* Long names, which would have too many of these, under their parts: of
  ``MAX_EDITS + 1`` parts at least one is untouched, at most ``MAX_EDITS`` places away.

Names that share a key are then compared by their exact edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# From this length on names are filed by parts, up to MAX_EDITS above it by deletions.
LONG = 24


def _one_deleted(text: Column) -> Column:
    """The text without its first character, without its second, and so on."""
    size = F.length(text)
    rest = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, size)),
    )
    return F.when(size > 0, rest).otherwise(F.array(text))


def _deletions(name: Column) -> Column:
    found = step = F.array(name)
    for _ in range(MAX_EDITS):
        step = F.array_distinct(F.flatten(F.transform(step, _one_deleted)))
        found = F.concat(found, step)
    return F.transform(F.array_distinct(found), lambda text: F.xxhash64(text))


def _parts(name: Column, lengths: range, shifts: range) -> Column:
    """Keys of the parts that a name has, or would have with other lengths and places."""
    parts = []
    for size in (F.length(name) + change for change in lengths):
        bounds = [F.floor(size * i / (MAX_EDITS + 1)).cast("int") for i in range(MAX_EDITS + 2)]
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            parts += [F.xxhash64(size, F.lit(i), name.substr(start + 1 + shift, end - start)) for shift in shifts]
    return F.array_distinct(F.array(*parts))


def _keys(name: Column, lengths: range, shifts: range) -> Column:
    none = F.array().cast("array<bigint>")
    short = F.when(F.length(name) <= LONG + MAX_EDITS, _deletions(name)).otherwise(none)
    return F.explode(F.concat(short, F.when(F.length(name) > LONG, _parts(name, lengths, shifts)).otherwise(none)))


def meant_names(names: DataFrame, ratio: int = 10) -> DataFrame:
    """``(name, meant, distance)`` for every name with a much more frequent neighbour.

    ``names`` has distinct names and how often each occurs, ``(name, n)``.  A
    neighbour is at most ``MAX_EDITS`` inserted, deleted or replaced characters away
    and occurs at least ``ratio`` times as often.  The nearest one is meant, then the
    most frequent, then the smallest.
    """
    near = range(-MAX_EDITS, MAX_EDITS + 1)
    rare = names.select("name", "n", _keys(F.col("name"), near, near).alias("key"))
    frequent = names.where(F.col("n") >= ratio).select(
        F.col("name").alias("meant"), F.col("n").alias("meant_n"), _keys(F.col("name"), range(1), range(1)).alias("key")
    )
    pairs = rare.join(frequent, "key").where((F.col("meant_n") >= ratio * F.col("n")) & (F.col("name") != F.col("meant")))
    pairs = pairs.withColumn("distance", F.levenshtein("name", "meant", MAX_EDITS)).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("meant_n")).alias("order"), "meant"))
    return pairs.groupBy("name").agg(best.alias("best")).select("name", "best.meant", "best.distance")
