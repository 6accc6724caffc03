"""Incremental access-log ingestion in repeated runs.

Each run processes the lines that landed since the previous run (Structured
Streaming with an ``availableNow`` trigger) and stops.  Progress lives in the
checkpoint, so a run that was stopped part-way resumes without loss, and the
idempotent per-batch writes mean a re-executed batch replaces its own output
instead of adding to it.

The store keeps, per (file_name, line_no), the first line received: a batch
adds only keys no earlier batch holds, so a line sent again later never adds
or replaces a row.  From those first lines it writes the typed requests and a
quarantine of the lines outside the log grammar.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.dedup import first_per_key
from linewise.plans import weblog
from linewise.streaming import access, sinks

KEY = ["file_name", "line_no"]


def _stored_keys(spark: SparkSession, store: str, before_batch: int) -> DataFrame | None:
    try:
        stored = spark.read.schema(f"{access.LINE_COLUMNS}, {sinks.BATCH_COLUMN} BIGINT").parquet(f"{store}/lines")
    except AnalysisException:
        return None
    return stored.where(F.col(sinks.BATCH_COLUMN) < F.lit(before_batch)).select(*KEY)


def _upsert(store: str):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_per_key(batch, KEY, [F.asc("received_at"), F.asc("value"), F.asc("server")])
        known = _stored_keys(spark, store, batch_id)
        new = firsts if known is None else firsts.join(known, KEY, "left_anti")
        sinks.versioned_upsert(f"{store}/lines")(new, batch_id)
        added = spark.read.schema(access.LINE_COLUMNS).parquet(f"{store}/lines/{sinks.BATCH_COLUMN}={batch_id}")
        sinks.versioned_upsert(f"{store}/typed")(weblog.parse_requests(added), batch_id)
        sinks.versioned_upsert(f"{store}/quarantine")(weblog.rejected_lines(added), batch_id)

    return per_batch


def run_once(spark: SparkSession, source_dir: str, store: str, checkpoint: str) -> None:
    """Process every line that has landed in ``source_dir`` and not been
    processed yet, then return."""
    query = (
        access.read_lines(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(_upsert(store))
        .start()
    )
    query.awaitTermination()


def read_typed(spark: SparkSession, store: str) -> DataFrame:
    return sinks.all_batches(spark, f"{store}/typed", access.REQUEST_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return sinks.all_batches(spark, f"{store}/quarantine", access.LINE_COLUMNS)
