"""Top-k selections.

``top_k`` keeps the k best rows overall: ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``, where every task keeps only its own k best rows
before they are merged, so no full sort or single-task shuffle of the input
happens.  Ranks are numbered afterwards, over at most k rows.

``top_k_per_group`` ranks within groups with ``row_number`` and keeps ranks
up to k.  Spark inserts a partial group limit before the shuffle for this
shape, so a group with very many rows sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows of ``df`` in ``order`` (which must be a total order
    for the result to be deterministic), numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns).orderBy(rank_col)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The k first rows of every group in ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= F.lit(k))
