"""Streaming jobs on small made-up arrivals."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from linewise.sources import storage
from linewise.streaming import access

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "server string, file_name string, line_no bigint, received_at timestamp, value string"
    )


def test_resent_lines_are_dropped_within_seven_days(spark):
    # Made-up arrivals of one file line, spanning more than a week in one batch.
    rows = [
        ("s", "f", 1, T0, "x"),
        ("s", "f", 1, T0 + 3 * DAY, "x"),
        ("s", "f", 1, T0 + 8 * DAY, "x"),
        ("s", "f", 1, T0 + 10 * DAY, "x"),
        ("s", "f", 1, T0 + 16 * DAY, "z"),
        ("s", "f", 1, T0 + 16 * DAY, "y"),
        ("s", "f", 2, T0 + 1 * DAY, "other"),
    ]
    base = storage.fresh_path(spark, "dedup-unit")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    _lines(spark, rows[:1]).write.parquet(landing)
    query = access.start_dedup_lines(spark, landing, out, checkpoint)
    query.processAllAvailable()
    _lines(spark, rows[1:]).coalesce(1).write.mode("append").parquet(landing)
    query.processAllAvailable()
    query.stop()
    got = sorted((r.line_no, r.received_at, r.value) for r in access.read_dedup_lines(spark, out).collect())
    assert got == [
        (1, T0, "x"),
        (1, T0 + 8 * DAY, "x"),
        (1, T0 + 16 * DAY, "y"),
        (2, T0 + 1 * DAY, "other"),
    ]


def test_resent_lines_of_many_weeks_follow_the_plain_rule(spark):
    # Made-up arrivals: few keys, many sends, equal times within and across batches.
    rng = random.Random(7)
    rows = sorted(
        {("s", "f", rng.randrange(6), T0 + rng.randrange(80) * DAY / 2, rng.choice("abc")) for _ in range(150)},
        key=lambda r: (r[3], r[4]),
    )
    kept, last = [], {}
    for row in rows:
        if row[2] not in last or row[3] - last[row[2]] > 7 * DAY:
            kept.append(row)
            last[row[2]] = row[3]
    base = storage.fresh_path(spark, "dedup-weeks")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    # The second batch brings the last rows of the first one again.
    for part in (rows[:70], rows[60:]):
        _lines(spark, part).coalesce(1).write.mode("append").parquet(landing)
        query = access.start_dedup_lines(spark, landing, out, checkpoint)
        query.processAllAvailable()
        query.stop()
    assert sorted(map(tuple, access.read_dedup_lines(spark, out).collect())) == sorted(kept)


def test_resent_lines_are_sorted_once_in_tasks_of_limited_size(spark, monkeypatch):
    # A batch of five weeks; tasks follow its rows, not the session's partitions.
    monkeypatch.setattr(access, "LINES_PER_TASK", 10, raising=False)
    rows = [("s", "f", i, T0 + (i % 35) * DAY, "x") for i in range(100)]
    base = storage.fresh_path(spark, "dedup-tasks")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    _lines(spark, rows).coalesce(1).write.parquet(landing)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        query = access.start_dedup_lines(spark, landing, out, checkpoint)
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    written = access.read_dedup_lines(spark, out).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 100
    assert len(written) > 5 and max(r["count"] for r in written) < 30

    marked = _lines(spark, rows).select("*", F.unix_micros("received_at").alias("_at"), F.lit(False).alias("_stored"))
    lo, hi = marked.agg(F.min("_at"), F.max("_at")).first()
    plan = access._first_sends(marked, lo, hi, access.DEDUP_HORIZON_SECONDS * 1_000_000, 3)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Sort [") == 1


def _log_line(ip: str, when: dt.datetime, resource: str) -> str:
    return f'{ip} - - [{when.strftime("%d/%b/%Y:%H:%M:%S")} +0000] "GET {resource} HTTP/1.1" 200 10'


def test_late_request_bridges_two_sessions(spark):
    # Made-up requests: two sessions 50 minutes apart, then a late request
    # between them that closes the gap, then one more far later.
    minute = dt.timedelta(minutes=1)
    first = [("s", "f", i, T0 + i * minute, _log_line("10.0.0.1", T0 + i * minute, "/a")) for i in range(3)]
    second = [("s", "f", 10, T0 + 52 * minute, _log_line("10.0.0.1", T0 + 52 * minute, "/b"))]
    late = [("s", "f", 20, T0 + 60 * minute, _log_line("10.0.0.1", T0 + 25 * minute, "/c"))]
    later = [("s", "f", 30, T0 + 200 * minute, _log_line("10.0.0.1", T0 + 200 * minute, "/a"))]
    base = storage.fresh_path(spark, "sessions-unit")
    landing, store, checkpoint = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    _lines(spark, first + second).coalesce(1).write.parquet(landing)
    query = access.start_sessions(spark, landing, store, checkpoint)
    query.processAllAvailable()
    before = sorted((r.session_start, r.requests) for r in access.read_sessions(spark, store).collect())
    assert before == [(T0, 3), (T0 + 52 * minute, 1)]
    for rows in (late, later):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    query.stop()
    got = sorted(
        (r.session_start, r.session_end, r.requests, r.distinct_resources)
        for r in access.read_sessions(spark, store).collect()
    )
    assert got == [
        (T0, T0 + 52 * minute, 5, 3),
        (T0 + 200 * minute, T0 + 200 * minute, 1, 1),
    ]
