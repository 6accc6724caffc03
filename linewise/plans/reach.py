"""How many different clients came, over any range of days.

Distinct counts of days can't be added up.  So each day keeps a small sketch of its
clients; sketches merge into that of all their days, without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import timebuckets
from linewise.plans import weblog

# 2 ** 14 registers: a standard error of 0.8 percent, in 16 KB at most.
SKETCH_SIZE = 14


def daily_clients(requests: DataFrame) -> DataFrame:
    """``(day, clients)``: a sketch of the client addresses of each UTC day."""
    day = timebuckets.utc_day(F.col("request_time")).alias("day")
    return weblog.timed_requests(requests).groupBy(day).agg(F.hll_sketch_agg("ip", SKETCH_SIZE).alias("clients"))


def clients_up_to(stored: DataFrame, days: int = 28) -> DataFrame:
    """``(day, clients_estimate)`` for each day from the first to the last one stored:
    the distinct clients of that day and the ``days - 1`` before it.

    ``stored`` holds ``daily_clients``, a day in one row or several.
    """
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted_on = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    merged = stored.select(counted_on.alias("day"), "clients").groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))
    estimate = F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).cast("double")
    return calendar.join(merged, "day", "left").select("day", estimate.alias("clients_estimate"))
