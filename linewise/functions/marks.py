"""Column expressions for exam marks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed course code: three upper-case letters, '-', three digits.
COURSE_CODE_PATTERN = "\\A[A-Z]{3}-[0-9]{3}\\z"

REASON_MISSING = "missing"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_BAD_COURSE = "bad_course"


def course_key(course: Column) -> Column:
    """Course code with every space removed and letters upper-cased."""
    return F.upper(F.replace(course, F.lit(" "), F.lit("")))


def is_number(mark: Column) -> Column:
    """True for a mark that is neither NULL nor NaN."""
    return mark.isNotNull() & ~F.isnan(mark)


def validation_reason(mark: Column, course: Column) -> Column:
    """The first problem of an entry, or NULL when it is fine."""
    return (
        F.when(mark.isNull(), F.lit(REASON_MISSING))
        .when(F.isnan(mark), F.lit(REASON_NOT_A_NUMBER))
        .when((mark < F.lit(0.0)) | (mark > F.lit(20.0)), F.lit(REASON_OUT_OF_RANGE))
        .when(~F.coalesce(course.rlike(COURSE_CODE_PATTERN), F.lit(False)), F.lit(REASON_BAD_COURSE))
    )


def one_point_band(mark: Column) -> Column:
    """Whole part of a mark in [0, 20); 20 falls in band 19, below 0 is -1 and
    above 20 is 20."""
    return (
        F.when(mark < F.lit(0.0), F.lit(-1))
        .when(mark > F.lit(20.0), F.lit(20))
        .when(mark == F.lit(20.0), F.lit(19))
        .otherwise(F.floor(mark).cast("int"))
    )
