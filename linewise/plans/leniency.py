"""How generously courses are marked, apart from how good their students are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import Versions, materialize


def course_leniency(current: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Leniency per course, in points, from one row per mark (``student_id``,
    ``course_key``, ``mark``).

    A mark is taken as the overall mean, plus the student's ability, plus the
    course's leniency.  Abilities and leniencies are those with the smallest sum
    of squares of what is left over and of themselves, so a course with few marks
    stays near zero.

    The abilities follow from the leniencies, which leaves one equation for each
    course.  These are solved by conjugate gradients; each step is a grouped sum
    over the students and one over the courses.  The error is at most
    ``tolerance`` times one more than the most marks of any student.
    """
    marks = materialize(
        current.groupBy("student_id", "course_key").agg(F.count("*").alias("n"), F.sum("mark").alias("total")), "marks"
    )
    mean = marks.agg(F.sum("total") / F.sum("n")).first()[0]

    def less_abilities(value, name: str) -> DataFrame:
        """Per course, the sum of ``value`` less what the students' abilities explain of it."""
        rows = marks if name in marks.columns else marks.join(steps.select("course_key", name), "course_key")
        ability = rows.groupBy("student_id").agg((F.sum(value) / (F.sum("n") + 1)).alias("ability"))
        return rows.join(ability, "student_id").groupBy("course_key").agg(F.sum(value - F.col("n") * F.col("ability")).alias("sum"))

    versions = Versions(current.sparkSession, "leniency", keep=2)
    sizes = marks.groupBy("course_key").agg(F.sum("n").alias("marked"), (F.sum("total") / F.sum("n")).alias("mean_mark"))
    weight = F.col("marked") + 1
    open_sum = less_abilities(F.col("total") - F.col("n") * F.lit(mean), "total")
    steps = versions.add(
        sizes.join(open_sum, "course_key").select(
            "course_key", "marked", "mean_mark", F.lit(0.0).alias("leniency"), F.col("sum").alias("open"), (F.col("sum") / weight).alias("step")
        )
    )

    def state(rows: DataFrame) -> tuple[float, float]:
        return rows.agg(F.sum(F.col("open") ** 2 / weight), F.max(F.abs(F.col("open")) / weight)).first()

    size, worst = state(steps)
    while worst is not None and worst > tolerance:
        effect = less_abilities(F.col("n") * F.col("step"), "step")
        # The course's own small pull towards zero adds one step.
        steps = versions.add(steps.join(effect, "course_key").withColumn("effect", F.col("sum") + F.col("step")).drop("sum"))
        length = size / steps.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        moved = steps.withColumns(
            {"leniency": F.col("leniency") + length * F.col("step"), "open": F.col("open") - length * F.col("effect")}
        ).drop("effect")
        before = size
        size, worst = state(moved)
        steps = moved.withColumn("step", F.col("open") / weight + size / before * F.col("step"))
    return steps.select("course_key", "marked", "mean_mark", "leniency")
