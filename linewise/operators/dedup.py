"""Keep one row per key.

Repeated deliveries (the same file line received twice, a sales file landing
again, a corrected mark) are resolved by keeping, for every key, the first
row in a given order.  ``row_number() = 1`` over a window partitioned by the
key plans with a partial group limit before the shuffle, so copies are
dropped map-side and only one row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each distinct ``key``, the row that comes first in ``order``.

    ``order`` should make rows of one key distinct (ending with a tie-breaker
    such as the full line text) or only exact copies may tie.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == F.lit(1))
        .drop("_pick")
    )
