"""Runnable exam-mark queries and jobs.

Queries take ``(spark, tables_dir)``, where ``tables_dir`` holds
``marks.parquet``.  ``run_passing_report`` is the grading job with explicit
input and output locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators.materialize import materialize
from linewise.plans import leniency, marks
from linewise.sources import sinks, storage, tables


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.marks(spark, tables_dir)


def run_passing_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Add the bonus, keep passing marks, and write them to ``output_path``.

    The passing rows are computed once and kept (memory, spilling to disk) for
    repeated reads; the returned DataFrame is that persisted result, which
    the caller unpersists when done.
    """
    entries = tables.read_path(spark, input_path, "marks")
    result = marks.passing(entries)
    sinks.write_table(result, output_path)
    return result


def marks_passing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with the bonus applied whose mark reaches 12, written and read back."""
    out = storage.fresh_path(spark, "passing-marks")
    result = run_passing_report(spark, tables.table_path(tables_dir, "marks"), out)
    result.unpersist()
    return spark.read.parquet(out)


def marks_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that fail validation, written to a quarantine table and read back."""
    out = storage.fresh_path(spark, "marks-quarantine")
    sinks.write_table(marks.validate(_entries(spark, tables_dir)), out)
    return spark.read.parquet(out)


def marks_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with one bonus point added."""
    return marks.shift(_entries(spark, tables_dir))


def marks_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose mark is 12 or more."""
    return marks.at_least(_entries(spark, tables_dir))


CURRENT_MARKS_SCHEMA = (
    "student_id BIGINT, course_key STRING, term STRING, entry_id BIGINT, mark DOUBLE, recorded_at TIMESTAMP"
)


def upsert_marks(spark: SparkSession, current_path: str | None, entries: DataFrame, output_path: str) -> None:
    """Merge entries into the current-marks table at ``current_path`` (none
    yet when None) and write the merged table to ``output_path``."""
    current = (
        spark.read.schema(CURRENT_MARKS_SCHEMA).parquet(current_path)
        if current_path
        else spark.createDataFrame([], CURRENT_MARKS_SCHEMA)
    )
    sinks.write_table(marks.merge_entries(current, entries), output_path)


def marks_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current mark per student, course and term: all entries upserted into an
    empty current-marks table, written and read back."""
    out = storage.fresh_path(spark, "current-marks")
    upsert_marks(spark, None, _entries(spark, tables_dir), out)
    return spark.read.parquet(out)


def marks_course_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and term: students, mean, minimum, maximum and passing count."""
    return marks.course_stats(_entries(spark, tables_dir))


def marks_rank_in_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students ranked by current mark within course and term."""
    return marks.rank_in_course(_entries(spark, tables_dir))


def marks_grade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per term and one-point band of current marks."""
    return marks.grade_histogram(_entries(spark, tables_dir))


def marks_term_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, each term's mark beside the previous term's."""
    return marks.term_progress(_entries(spark, tables_dir))


def run_term_results(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The whole marks job per student: merge corrections, write current entries
    without a usable mark to ``<output>/quarantine`` and each student's result per
    term to ``<output>/results``."""
    current = materialize(marks.latest(tables.read_path(spark, input_path, "marks")), "current-marks")
    sinks.write_table(marks.unusable(current), f"{output_path}/quarantine")
    sinks.write_table(marks.term_results(current), f"{output_path}/results")


def student_term_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's courses, passes and mean mark per term, written and read back."""
    out = storage.fresh_path(spark, "term-results")
    run_term_results(spark, tables.table_path(tables_dir, "marks"), out)
    return spark.read.parquet(f"{out}/results")


def course_leniency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How generously each course is marked, apart from how good its students are."""
    return leniency.course_leniency(marks.usable(marks.latest(_entries(spark, tables_dir))))
