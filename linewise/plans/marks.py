"""Exam-mark adjustment and reporting, as DataFrame functions.

The grading job adds a bonus to every mark and keeps the adjusted marks that
reach a pass threshold.  Around it: validation of exported entries, merging
corrections into one current mark per student, course and term, and reports
over the current marks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import marks as mk
from linewise.operators.dedup import first_per_key
from linewise.operators.materialize import materialize

BONUS = 1.0
PASS_MARK = 12.0


def shift(df: DataFrame, col: str = "mark", bonus: float = BONUS) -> DataFrame:
    """Adds ``bonus`` to every mark, with no cap; NULL and NaN stay as they are."""
    return df.withColumn(col, F.col(col) + F.lit(bonus))


def at_least(df: DataFrame, col: str = "mark", minimum: float = PASS_MARK) -> DataFrame:
    """Rows whose mark is ``minimum`` or more (NULL and NaN are dropped)."""
    return df.where((F.col(col) >= F.lit(minimum)) & ~F.isnan(F.col(col)))


def passing(
    df: DataFrame,
    col: str = "mark",
    bonus: float = BONUS,
    minimum: float = PASS_MARK,
    storage_level: StorageLevel | None = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Bonus first, then threshold, so a raw 11 passes.  The result is
    persisted at ``storage_level`` (when given) so repeated reads reuse one
    computation; the caller unpersists it."""
    result = at_least(shift(df, col, bonus), col, minimum)
    return result.persist(storage_level) if storage_level is not None else result


def validate(entries: DataFrame) -> DataFrame:
    """Entries that fail a check, with the first failing ``reason``."""
    reason = mk.validation_reason(F.col("mark"), F.col("course"))
    return entries.select(
        "entry_id", "student_id", "course", "term", "mark", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def latest(entries: DataFrame) -> DataFrame:
    """One current entry per (student_id, course_key, term): the latest
    ``recorded_at``, ties going to the largest ``entry_id``."""
    keyed = entries.select(
        "student_id",
        mk.course_key(F.col("course")).alias("course_key"),
        "term",
        "entry_id",
        "mark",
        "recorded_at",
    )
    return first_per_key(
        keyed, ["student_id", "course_key", "term"], [F.desc("recorded_at"), F.desc("entry_id")]
    )


def merge_entries(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert mark entries into the current-marks table (``latest`` output)
    keyed by student, course and term.  Applying the same entries again, in
    any order, gives the same table."""
    return latest(
        current.withColumnRenamed("course_key", "course").unionByName(
            entries.select("student_id", "course", "term", "entry_id", "mark", "recorded_at")
        )
    )


def current_marks(entries: DataFrame) -> DataFrame:
    """Latest entries whose mark is a number (neither NULL nor NaN)."""
    return latest(entries).where(mk.is_number(F.col("mark")))


def course_stats(entries: DataFrame, bonus: float = BONUS, minimum: float = PASS_MARK) -> DataFrame:
    return current_marks(entries).groupBy("course_key", "term").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("mark").alias("mean_mark"),
        F.min("mark").alias("min_mark"),
        F.max("mark").alias("max_mark"),
        F.count_if(F.col("mark") + F.lit(bonus) >= F.lit(minimum)).alias("passing"),
    )


def rank_in_course(entries: DataFrame) -> DataFrame:
    """Rank students by current mark within course and term (ties share a
    rank, the next rank skips).

    The rank is one more than the number of better marks, so it is taken from
    the counts per distinct mark and joined back: no task sorts a whole course.
    """
    group = ["course_key", "term"]
    current = materialize(current_marks(entries).select(*group, "student_id", "mark"))
    better = Window.partitionBy(*group).orderBy(F.desc("mark")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = current.groupBy(*group, "mark").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select(*group, "mark", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("rank"))
    return current.join(ranks, [*group, "mark"]).select(*group, "student_id", "mark", "rank")


def grade_histogram(entries: DataFrame) -> DataFrame:
    return (
        current_marks(entries)
        .groupBy("term", mk.one_point_band(F.col("mark")).alias("band"))
        .agg(F.count(F.lit(1)).alias("students"))
    )


def term_progress(entries: DataFrame) -> DataFrame:
    """Per student and course: each term's current mark next to the mark of
    the student's previous term in that course (terms compare as text,
    '2024-S1' < '2024-S2' < '2025-S1'), and the change.  One student's terms
    in one course are a handful of rows, so the window groups stay small."""
    w = Window.partitionBy("student_id", "course_key").orderBy("term")
    current = current_marks(entries).select("student_id", "course_key", "term", "mark")
    return current.select(
        "student_id",
        "course_key",
        "term",
        "mark",
        F.lag("term").over(w).alias("previous_term"),
        F.lag("mark").over(w).alias("previous_mark"),
    ).withColumn("change", F.col("mark") - F.col("previous_mark"))


def usable(current: DataFrame) -> DataFrame:
    """Current entries (``latest`` output) with a mark from 0 to 20."""
    return current.where(_usable())


def unusable(current: DataFrame) -> DataFrame:
    """Current entries (``latest`` output) without a mark from 0 to 20."""
    return current.where(~_usable())


def term_results(current: DataFrame, bonus: float = BONUS, minimum: float = PASS_MARK) -> DataFrame:
    """Per student and term, from ``latest`` output: courses, those with a usable
    mark, those passed with the bonus, and the mean usable mark without it."""
    mark = F.when(_usable(), F.col("mark"))
    return current.groupBy("student_id", "term").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count(mark).alias("marked"),
        F.count_if(mark + F.lit(bonus) >= F.lit(minimum)).alias("passed"),
        F.avg(mark).alias("mean_mark"),
    )


def _usable():
    return mk.is_number(F.col("mark")) & F.col("mark").between(0.0, 20.0)
