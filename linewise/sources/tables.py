"""The raw input tables, read with fixed schemas.

Nothing is inferred: each table has its schema in code, so a file with an
extra or re-typed column cannot silently change a job.  Only the columns a
query uses reach the Parquet reader (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Web-server access-log lines, as collected: one row per received line.
ACCESS_LINES_SCHEMA = (
    "server STRING, file_name STRING, line_no BIGINT, received_at TIMESTAMP, value STRING"
)
# Sales records, one raw text line per sale, as delivered in monthly files.
SALES_LINES_SCHEMA = "file_name STRING, line_no INT, loaded_at TIMESTAMP, value STRING"
# Prose lines of text documents.
TEXT_LINES_SCHEMA = "doc_name STRING, line_no INT, value STRING"
# Exam marks as exported by a grading system.
MARKS_SCHEMA = (
    "entry_id BIGINT, student_id BIGINT, course STRING, term STRING, mark DOUBLE, "
    "recorded_at TIMESTAMP"
)

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    # The same lines with the time taken at their end.
    "timed_lines": ACCESS_LINES_SCHEMA,
    "sales_lines": SALES_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "marks": MARKS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder holding the raw table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables stored as ``<tables_dir>/<name>.parquet``."""
    return read_path(spark, table_path(tables_dir, name), name)


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timed_lines")


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marks")
