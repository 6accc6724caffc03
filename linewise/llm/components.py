"""Connected components of a distributed edge table.

Alternates the "large star" and "small star" steps: every node hangs its
larger (then its smaller) neighbours below the smallest node it knows, until
the edges form stars whose centres are the smallest nodes.  The number of
edges never grows, each step is a grouped minimum (combined before the
shuffle) and a join, and the edges of a step are written to the shared folder,
so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import materialize


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("node <> lower").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("lower", "node"))
    centre = both.groupBy("node").agg(F.min("lower").alias("low"))
    centre = centre.select("node", F.least("node", "low").alias("low"))
    larger = both.where("lower > node").join(centre, "node")
    return _oriented(larger.select(F.col("lower").alias("node"), F.col("low").alias("lower")))


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("node").agg(F.min("lower").alias("low"))
    moved = edges.join(centre, "node").select(
        F.col("lower").alias("node"), F.col("low").alias("lower")
    )
    return _oriented(moved.union(centre))


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "lower")).alias("x"))
    return tuple(row.first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge that is not itself a root.

    ``edges`` has two columns of one orderable type, in any direction; nulls
    and self-loops are ignored, repeated edges are harmless.  ``root`` is the
    smallest node reachable.  A node that is missing from the result is its
    own root.
    """
    first, second = edges.columns
    current = edges.where(F.col(first).isNotNull() & F.col(second).isNotNull()).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("lower")
    )
    current = materialize(_oriented(current), "edges")
    seen = _digest(current)
    while seen[0]:
        current = materialize(_small_star(_large_star(current)), "edges")
        now = _digest(current)
        if now == seen:
            break
        seen = now
    return current.select("node", F.col("lower").alias("root"))
