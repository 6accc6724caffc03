"""Materialise an intermediate result that several branches of a plan read.

Spark recomputes a DataFrame for every branch that consumes it unless the
branches happen to share an identical shuffle.  When a plan fans out from an
already reduced table (per-minute counts, per-session summaries), writing that
table once below the session's shared checkpoint folder and reading it in
each branch is cheaper than recomputing the scan and parse behind it, and it
survives the loss of executors.

A written Parquet table is used rather than ``DataFrame.checkpoint``: the
latter computes its input twice (once for the action, once to save it)
unless the input is also cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.sources import storage


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed now, stored in the shared folder, and read back."""
    spark = df.sparkSession
    path = storage.fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Versions:
    """Successive versions of one table in an iteration.

    Only the latest ``keep`` stay in the shared folder; older ones, which this
    object wrote itself, are deleted.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int):
        self._spark, self._name, self._keep = spark, name, keep
        self._written: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """``df`` computed now, stored as the latest version, and read back."""
        path = storage.fresh_path(self._spark, self._name)
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        if len(self._written) > self._keep:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.schema(df.schema).parquet(path)
