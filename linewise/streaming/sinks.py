"""Idempotent micro-batch sinks for Structured Streaming jobs.

``versioned_upsert`` writes every micro-batch to its own folder named after
the batch id, replacing whatever a failed earlier attempt of the same batch
left there.  Spark re-runs a batch with the same id after a restart, so the
folder ends up written exactly once.  Aggregations in update mode emit the
new value of every changed group; ``latest_versions`` reads the table back
keeping, per key, the row of the highest batch -- an upsert.

``append_batches`` is the same without keys: every batch's rows are kept,
each batch written once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.dedup import first_per_key

BATCH_COLUMN = "_batch"


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each batch under ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return write


append_batches = versioned_upsert


def latest_versions(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """Per ``key``, the row written by the latest batch."""
    stored = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(path)
    return first_per_key(stored, key, [F.desc(BATCH_COLUMN)]).drop(BATCH_COLUMN)


def all_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by any batch."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(path).drop(BATCH_COLUMN)
