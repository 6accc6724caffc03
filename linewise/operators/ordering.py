"""Global positions in a sort order, without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition.  ``with_positions`` instead range-partitions the rows on the sort
key, numbers rows within each partition, and adds the number of rows in all
earlier partitions -- a table with one row per partition.  The
range-partitioned rows are written once, since both the partition sizes and
the numbering read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.materialize import materialize


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus its 1-based position in ``order`` (a total order)."""
    # Written once: both the per-partition sizes and the numbering read it.
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranged")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition of ``ranged``: a small, bounded broadcast.
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset"
    )
