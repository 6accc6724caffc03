"""Exact percentiles of whole numbers that stay distributed for hot groups.

Spark's ``percentile`` keeps a group's values in the memory of one task.  Here
values are first counted in coarse ranges; running sums over these few rows per
group tell which range holds each percentile, and only the values of those
ranges are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values that agree above this many low bits are in one range.
RANGE_BITS = 12


def exact_percentiles(counts: DataFrame, key: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``key`` columns and, for each name in ``percents``, the smallest value
    that at least that percentage of the group's rows do not exceed.

    ``counts`` has one row per key and value, with the number of rows in ``n``.
    It is read twice, so it should be stored.  Key columns must not be null.
    """
    key = list(key)
    ranged = counts.withColumn("_range", F.shiftright(F.col(value), RANGE_BITS))
    sums = ranged.groupBy(*key, "_range").agg(F.sum("n").alias("_n"))
    group = Window.partitionBy(*key)
    running = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select(
        *key, "_range", (F.sum("_n").over(running) - F.col("_n")).alias("_before"), "_n", F.sum("_n").over(group).alias("_all")
    )
    # The rank of a percentile is its share of the rows, rounded up.
    rank = {name: F.ceil(F.col("_all") * percent / F.lit(100).cast("decimal(3,0)")) for name, percent in percents.items()}
    wanted = sums.select(
        *key,
        "_range",
        F.inline(F.array(*(F.struct(F.lit(name).alias("_name"), (r - F.col("_before")).cast("bigint").alias("_rank")) for name, r in rank.items()))),
        "_n",
    ).where("_rank between 1 and _n")
    ordered = Window.partitionBy(*key, "_name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.join(wanted.drop("_n"), [*key, "_range"]).withColumn("_upto", F.sum("n").over(ordered))
    return (
        found.where("_upto >= _rank")
        .groupBy(*key)
        .agg(*(F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents))
    )
