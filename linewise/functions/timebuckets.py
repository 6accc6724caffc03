"""UTC calendar buckets for timestamps, independent of the session time zone.

Spark's ``date_trunc`` and ``to_date`` work in the session time zone.  The
reports here are defined on UTC hours, minutes and days, so buckets are
computed from epoch seconds instead, which gives the same answer whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def floor_seconds(ts: Column, seconds: int) -> Column:
    """The instant ``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def utc_minute(ts: Column) -> Column:
    return floor_seconds(ts, SECONDS_PER_MINUTE)


def utc_hour(ts: Column) -> Column:
    return floor_seconds(ts, SECONDS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, as DATE."""
    epoch = F.unix_seconds(ts)
    return F.date_from_unix_date(((epoch - F.pmod(epoch, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))
