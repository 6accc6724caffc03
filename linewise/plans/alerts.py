"""Troubles to act on: outages, broken links and guessed passwords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline, timebuckets
from linewise.plans import weblog

MISSING_STATUSES = (404, 410)
REFUSED_STATUSES = (401, 403)


def server_error_bursts(requests: DataFrame, threshold_pct: int = 50) -> DataFrame:
    """Per server, the longest runs of consecutive minutes in each of which more
    than ``threshold_pct`` percent of the requests failed."""
    minutes = weblog.timed_requests(requests).groupBy("server", timebuckets.utc_minute(F.col("request_time")).alias("minute")).agg(
        F.count("*").alias("requests"), F.count_if(logline.is_error(F.col("status"))).alias("errors")
    )
    return bursts_of_minutes(minutes, threshold_pct)


def bursts_of_minutes(minutes: DataFrame, threshold_pct: int = 50) -> DataFrame:
    """``server_error_bursts`` from the ``requests`` and ``errors`` per server and minute."""
    failing = minutes.where(100 * F.col("errors") > threshold_pct * F.col("requests"))
    # Minute number less position is the same all through a run.
    position = F.row_number().over(Window.partitionBy("server").orderBy("minute"))
    runs = failing.withColumn("_run", F.unix_seconds("minute") / 60 - position)
    return runs.groupBy("server", "_run").agg(
        F.min("minute").alias("burst_start"),
        F.max("minute").alias("burst_end"),
        F.count("*").alias("minutes"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        (100.0 * F.sum("errors") / F.sum("requests")).alias("error_pct"),
    ).drop("_run")


def broken_links(lines: DataFrame) -> DataFrame:
    """Links to missing pages: the page with the link, the missing page, how often
    the link was followed, by how many clients, and when last."""
    missing = weblog.with_request_time(weblog.parse_requests(lines, ("value",)).where(F.col("status").isin(*MISSING_STATUSES)))
    links = missing.withColumn("referrer", logline.referrer(F.col("value"))).where(logline.is_web_referrer(F.col("referrer")))
    key = [logline.resource_path(F.col("referrer")).alias("source"), logline.resource_path(F.col("resource")).alias("target")]
    per_client = links.groupBy(*key, "ip").agg(F.count("*").alias("hits"), F.max("request_time").alias("last_hit"))
    return per_client.groupBy("source", "target").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("clients"), F.max("last_hit").alias("last_hit")
    )


def is_login_attempt() -> Column:
    """Whether a request sends the login form."""
    return (F.col("method") == "POST") & (logline.resource_path(F.col("resource")) == "/login")


def guessed_logins(requests: DataFrame, window_seconds: int = 600, limit: int = 10) -> DataFrame:
    """Successful logins of a client that follow at least ``limit`` refused ones
    within the ``window_seconds`` before.  Attempts are counted per client and
    second first, so a flood of them stays small."""
    attempts = weblog.timed_requests(requests.where(is_login_attempt())).groupBy("ip", F.col("request_time").alias("login_time")).agg(
        F.count_if(~logline.is_error(F.col("status"))).alias("logins"),
        F.count_if(F.col("status").isin(*REFUSED_STATUSES)).alias("refused"),
    )
    before = Window.partitionBy("ip").orderBy(F.unix_seconds("login_time")).rangeBetween(-window_seconds, -1)
    return attempts.withColumn("failures", F.sum("refused").over(before)).where((F.col("logins") > 0) & (F.col("failures") >= limit)).select(
        "ip", "login_time", "logins", "failures"
    )
