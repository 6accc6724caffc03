"""How long requests take, from log lines that end with the time taken.

Such a line is an ordinary access-log line followed by a space and whole
microseconds.  Lines without a usable time taken or request time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline, timebuckets
from linewise.operators.materialize import materialize
from linewise.operators.percentiles import exact_percentiles
from linewise.plans import weblog

SLOW_MICROS = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def served_requests(lines: DataFrame) -> DataFrame:
    """``server, resource, request_time, taken_us`` of the usable lines."""
    requests = weblog.timed_requests(weblog.parse_requests(lines, ("server", "value")))
    taken = logline.time_taken(F.col("value")).alias("taken_us")
    return requests.select("server", "resource", "request_time", taken).where(F.col("taken_us").isNotNull())


def latency_percentiles(lines: DataFrame) -> DataFrame:
    """Requests, exact percentiles and maximum of the time taken, per server and UTC hour."""
    key = ["server", "hour"]
    served = served_requests(lines).withColumn("hour", timebuckets.utc_hour(F.col("request_time")))
    counts = materialize(served.groupBy(*key, "taken_us").agg(F.count("*").alias("n")), "times-taken")
    whole = counts.groupBy(*key).agg(F.sum("n").alias("requests"), F.max("taken_us").alias("max_us"))
    marks = exact_percentiles(counts, key, "taken_us", {"p50_us": 50, "p95_us": 95, "p99_us": 99})
    return whole.join(marks, key).select(*key, "requests", "p50_us", "p95_us", "p99_us", "max_us")


def slow_resources(lines: DataFrame, limit_us: int = SLOW_MICROS) -> DataFrame:
    """Paths with a request slower than ``limit_us``: how many are slow, the 95th
    percentile, and the serving time of all the path's requests."""
    served = served_requests(lines).withColumn("path", logline.resource_path(F.col("resource")))
    counts = materialize(served.groupBy("path", "taken_us").agg(F.count("*").alias("n")), "times-taken")
    spent = F.sum(F.col("taken_us").cast("decimal(12,0)") * F.col("n").cast("decimal(19,0)"))
    whole = counts.groupBy("path").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("taken_us") > limit_us, F.col("n")).otherwise(0)).alias("slow_requests"),
        (spent.cast("double") / 1e6).alias("total_seconds"),
    )
    slow = whole.where("slow_requests > 0")
    marks = exact_percentiles(counts.join(slow.select("path"), "path", "left_semi"), ["path"], "taken_us", {"p95_us": 95})
    return slow.join(marks, "path").select(
        "path",
        "requests",
        "slow_requests",
        (100.0 * F.col("slow_requests") / F.col("requests")).alias("slow_pct"),
        "p95_us",
        "total_seconds",
    )


def peak_concurrency(lines: DataFrame) -> DataFrame:
    """The most requests a server had in progress at once, per UTC hour, and when
    that was first reached.  ``lines`` should hold every line once.

    A request counts from its request time until the time taken has passed, in
    each hour that it touches, so hours are counted independently.  Within an hour,
    each minute starts from the sum of the minutes before it.
    """
    start = F.unix_micros("request_time")
    spans = served_requests(lines).where("taken_us > 0").select("server", start.alias("start"), (start + F.col("taken_us")).alias("end"))
    first_hour = F.floor(F.col("start") / F.lit(MICROS_PER_HOUR))
    last_hour = F.floor((F.col("end") - 1) / F.lit(MICROS_PER_HOUR))
    spans = spans.select("*", F.explode(F.sequence(first_hour, last_hour)).alias("_hour"))
    opened = F.greatest("start", F.col("_hour") * MICROS_PER_HOUR)
    changes = spans.select(
        "server",
        "_hour",
        F.inline(F.array(F.struct(opened.alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))),
    ).where(F.col("at") < (F.col("_hour") + 1) * MICROS_PER_HOUR)
    # An end and a beginning at one instant cancel out before the running sum.
    minute = F.floor(F.col("at") / F.lit(MICROS_PER_HOUR // 60)).alias("_minute")
    changes = materialize(changes.groupBy("server", "_hour", minute, "at").agg(F.sum("change").alias("change")), "changes")
    earlier = Window.partitionBy("server", "_hour").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("server", "_hour", "_minute").agg(F.sum("change").alias("_sum"))
    minutes = minutes.select("server", "_hour", "_minute", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_open"))
    upto = Window.partitionBy("server", "_hour", "_minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_progress = (F.col("_open") + F.sum("change").over(upto)).alias("peak")
    busy = changes.join(minutes, ["server", "_hour", "_minute"]).select(
        "server", "_hour", F.struct(in_progress, (-F.col("at")).alias("before")).alias("now")
    )
    return busy.groupBy("server", "_hour").agg(F.max("now").alias("top")).select(
        "server",
        F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR).alias("hour"),
        F.col("top.peak").alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
    )
