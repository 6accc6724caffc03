"""Square matrices kept as a table of dense blocks, so that no task holds a whole one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import Versions

SIDE = 512
BLOCKS = "i BIGINT, j BIGINT, block BINARY"


def from_entries(entries: DataFrame) -> DataFrame:
    """Blocks of the matrix with the given ``row``, ``col`` (from 0) and ``value``."""

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros((SIDE, SIDE))
        block[rows["row"] % SIDE, rows["col"] % SIDE] = rows["value"]
        return pd.DataFrame({"i": [key[0]], "j": [key[1]], "block": [block.tobytes()]})

    return entries.groupBy(F.floor(F.col("row") / SIDE).alias("i"), F.floor(F.col("col") / SIDE).alias("j")).applyInPandas(fill, BLOCKS)


def to_entries(matrix: DataFrame) -> DataFrame:
    """The entries of a matrix other than zero."""

    def unfold(batches):
        for batch in batches:
            for i, j, data in zip(batch["i"], batch["j"], batch["block"]):
                block = np.frombuffer(data).reshape(SIDE, SIDE)
                row, col = block.nonzero()
                yield pd.DataFrame({"row": row + i * SIDE, "col": col + j * SIDE, "value": block[row, col]})

    return matrix.mapInPandas(unfold, "row BIGINT, col BIGINT, value DOUBLE")


def times(a: DataFrame, b: DataFrame) -> DataFrame:
    """The product of two matrices."""

    def multiply(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((SIDE, SIDE))
        for left, right in zip(pairs["left"], pairs["right"]):
            total += np.frombuffer(left).reshape(SIDE, SIDE) @ np.frombuffer(right).reshape(SIDE, SIDE)
        return pd.DataFrame({"i": [key[0]], "j": [key[1]], "block": [total.tobytes()]})

    left = a.select("i", F.col("j").alias("k"), F.col("block").alias("left"))
    right = b.select(F.col("i").alias("k"), "j", F.col("block").alias("right"))
    return left.join(right, "k").groupBy("i", "j").applyInPandas(multiply, BLOCKS)


def plus(a: DataFrame, b: DataFrame) -> DataFrame:
    """The sum of two matrices."""

    def add(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(block) for block in both["block"])
        return pd.DataFrame({"i": [key[0]], "j": [key[1]], "block": [total.tobytes()]})

    return a.unionByName(b).groupBy("i", "j").applyInPandas(add, BLOCKS)


def expected_visits(steps: DataFrame, tolerance: float = 1e-16) -> DataFrame:
    """How often a chain that starts in one state comes to another, its start aside.

    ``steps`` has the chances of going from a state to the next one; what a row lacks
    to one is the chance that the chain ends there.  The sum over 1, 2, 4, ... steps is
    doubled until the chance that a chain still goes on is below ``tolerance``.
    """
    largest = F.udf(lambda block: float(np.frombuffer(block).max()), "double")
    powers = Versions(steps.sparkSession, "chain-steps", keep=2)
    sums = Versions(steps.sparkSession, "chain-visits", keep=2)
    power = visits = powers.add(steps)
    while (power.agg(F.max(largest("block"))).first()[0] or 0.0) > tolerance:
        visits = sums.add(plus(visits, times(power, visits)))
        power = powers.add(times(power, power))
    return visits
