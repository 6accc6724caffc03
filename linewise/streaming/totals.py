"""Running totals over arriving sales lines and text lines.

Both jobs are streaming aggregations in update mode: every micro-batch emits
the new total of each changed key, stored by the idempotent versioned sink,
so the latest version per key is the running total and a restarted job
neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions import salesline, text
from linewise.plans import sales
from linewise.sources import tables
from linewise.streaming import sinks


def read_sales_lines(spark: SparkSession, source_dir: str, **options: str | int) -> DataFrame:
    return spark.readStream.schema(tables.SALES_LINES_SCHEMA).options(**options).parquet(source_dir)


def read_text_lines(spark: SparkSession, source_dir: str, **options: str | int) -> DataFrame:
    return spark.readStream.schema(tables.TEXT_LINES_SCHEMA).options(**options).parquet(source_dir)


def city_totals(lines: DataFrame) -> DataFrame:
    """Exact running total per city of the good sales lines."""
    return (
        sales.parse_sales(lines, ())
        .groupBy("city")
        .agg(*sales.part_sums())
    )


def start_city_totals(
    spark: SparkSession, source_dir: str, output: str, quarantine: str, checkpoint: str
) -> list[StreamingQuery]:
    lines = read_sales_lines(spark, source_dir)
    totals = (
        city_totals(lines)
        .writeStream.option("checkpointLocation", f"{checkpoint}/totals")
        .outputMode("update")
        .foreachBatch(sinks.versioned_upsert(output))
        .start()
    )
    bad = (
        sales.bad_lines(lines)
        .writeStream.option("checkpointLocation", f"{checkpoint}/quarantine")
        .format("parquet")
        .option("path", quarantine)
        .start()
    )
    return [totals, bad]


def read_city_totals(spark: SparkSession, output: str) -> DataFrame:
    latest = sinks.latest_versions(spark, output, ["city"], "city STRING, _exact DECIMAL(38,8), _rest DOUBLE")
    return latest.select("city", salesline.joined(F.col("_exact"), F.col("_rest")).alias("total")).orderBy("city")


def word_counts(lines: DataFrame) -> DataFrame:
    """Running count of every exact space-separated token."""
    return (
        lines.select(F.explode(text.tokens(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def start_word_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str) -> StreamingQuery:
    return (
        word_counts(read_text_lines(spark, source_dir))
        .writeStream.option("checkpointLocation", checkpoint)
        .outputMode("update")
        .foreachBatch(sinks.versioned_upsert(output))
        .start()
    )


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return sinks.latest_versions(spark, output, ["word"], "word STRING, occurrences BIGINT")
