"""What outages cost: the visits they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline, timebuckets
from linewise.operators import sessions
from linewise.operators.materialize import materialize
from linewise.plans import alerts, weblog


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def server_visits(parts: DataFrame, gap_seconds: int = weblog.SESSION_GAP_SECONDS) -> DataFrame:
    """``ip, session_end, server, first_used, last_used``: when each client session
    used each of its servers, from times per client, server and minute."""
    bucket = sessions.bucket_of("start", weblog.SESSION_BUCKET_SECONDS)
    span = [F.min("start").alias("start"), F.max("end").alias("end")]
    used = parts.groupBy("ip", bucket.alias("_bucket"), "server").agg(*span)
    local = sessions.stitch(used.groupBy("ip", "_bucket").agg(*span), "ip", gap_seconds)
    used = used.join(local.select("ip", "_bucket", "session_start"), ["ip", "_bucket"])
    visits = used.groupBy("ip", "session_start", "server").agg(F.min("start").alias("first_used"), F.max("end").alias("last_used"))
    return visits.withColumn("session_end", F.max("last_used").over(Window.partitionBy("ip", "session_start")))


def outage_visits(requests: DataFrame, threshold_pct: int = 50) -> DataFrame:
    """Per outage of ``server_error_bursts``: the visits that were using the server at
    some moment of it, their clients, and the visits that ended before it was over.

    Requests are reduced once to a row per client, server and minute.  Outages and
    visits then meet in the hours they share; a pair counts in the first of these only.
    """
    minute = timebuckets.utc_minute(F.col("request_time")).alias("minute")
    parts = weblog.timed_requests(requests).groupBy("server", "ip", minute).agg(
        F.min("request_time").alias("start"),
        F.max("request_time").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(logline.is_error(F.col("status"))).alias("errors"),
    )
    parts = materialize(parts, "client-minutes")
    minutes = parts.groupBy("server", "minute").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    outages = alerts.bursts_of_minutes(minutes, threshold_pct).select("server", "burst_start", "burst_end")
    outages = outages.withColumn("over", F.col("burst_end") + F.expr("INTERVAL 1 MINUTE"))
    outages = outages.withColumn("hour", F.explode(F.sequence(_hour(F.col("burst_start")), _hour(F.col("burst_end")))))
    visits = server_visits(parts)
    visits = visits.withColumn("hour", F.explode(F.sequence(_hour(F.col("first_used")), _hour(F.col("last_used")))))
    hit = visits.join(outages, ["server", "hour"]).where(
        (F.col("first_used") < F.col("over"))
        & (F.col("last_used") >= F.col("burst_start"))
        & (F.col("hour") == F.greatest(_hour(F.col("first_used")), _hour(F.col("burst_start"))))
    )
    outage = ["server", "burst_start", "burst_end"]
    clients = hit.groupBy(*outage, "ip").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("session_end") < F.col("over")).alias("left")
    )
    return clients.groupBy(*outage).agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("clients"), F.sum("left").alias("visits_left")
    )
