"""Inactivity-gap sessions that stay distributed when one key is very hot.

A session of a key (a client address) is a maximal run of its events, in time
order, where no two consecutive events are more than ``gap`` apart (exactly
``gap`` does not split).  The textbook plan -- a window partitioned by key --
sends all events of a key to one task, which breaks when one client makes a
third of all requests.

Here events are first sessionised inside (key, time bucket) partitions.  Each
bucket yields a few *local sessions* (start, end, counts).  Local sessions of
a key are disjoint and ordered in time, and consecutive ones belong to the
same session exactly when the silence between them is at most ``gap``; that
stitching runs over the local-session table, which has at most one row per
key, bucket and session -- tiny next to the events.  A very busy key is thus
spread over as many tasks as it has active buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def bucket_of(time: str, bucket_seconds: int) -> Column:
    """Number of the time bucket that an event falls in."""
    return F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_seconds * MICROS_PER_SECOND))


def local_sessions(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int,
    bucket_seconds: int = 600,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Events with ``_bucket`` and ``_local``: the session number inside the
    (key, bucket) partition, counted in (time, *order) order."""
    w = Window.partitionBy(key, "_bucket").orderBy(F.col(time), *order)
    prev = F.lag(F.col(time)).over(w)
    starts = F.when(
        prev.isNull()
        | (F.unix_micros(F.col(time)) - F.unix_micros(prev) > F.lit(gap_seconds * MICROS_PER_SECOND)),
        F.lit(1),
    ).otherwise(F.lit(0))
    return (
        events.withColumn("_bucket", bucket_of(time, bucket_seconds))
        .withColumn("_starts", starts)
        .withColumn("_local", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_starts")
    )


def stitch(local: DataFrame, key: str, gap_seconds: int, carry: Sequence[str] = ()) -> DataFrame:
    """Map each local session (``key, _bucket, _local, start, end``) to the
    ``session_start`` of the session it belongs to, plus ``_joins_previous``:
    whether it continues the local session before it.  For every column ``c``
    in ``carry``, ``_prev_c`` holds that column of the previous local session."""
    w = Window.partitionBy(key).orderBy("start")
    for c in carry:
        local = local.withColumn(f"_prev_{c}", F.lag(c).over(w))
    prev_end = F.lag("end").over(w)
    joins = prev_end.isNotNull() & (
        F.unix_micros(F.col("start")) - F.unix_micros(prev_end) <= F.lit(gap_seconds * MICROS_PER_SECOND)
    )
    flagged = local.withColumn("_joins_previous", joins)
    session_start = F.max(F.when(~F.col("_joins_previous"), F.col("start"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("session_start", session_start)
