"""Table sinks: write a result to a folder and read it back.

Jobs that must leave a table behind (typed requests, quarantines, reports)
write Parquet to a folder the caller names.  Reading the written folder back
gives the caller a DataFrame whose lineage starts at the stored files, so
later use does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
