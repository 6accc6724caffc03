"""UTC buckets do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.jobs import sales, weblog


def _as_instants(df):
    out = []
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            out.append(F.unix_micros(name).alias(name))
        elif dtype == "date":
            out.append(F.unix_date(name).alias(name))
        else:
            out.append(F.col(name))
    return sorted(tuple(r) for r in df.select(*out).collect())


@pytest.mark.parametrize(
    "query",
    [
        weblog.requests_per_hour,
        weblog.daily_unique_clients,
        weblog.top_ips_per_day,
        weblog.burst_clients,
        weblog.stream_late_lines,
        sales.sales_monthly_by_city,
        sales.sales_yoy_growth,
    ],
)
def test_results_match_across_session_time_zones(spark, sf001, query):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _as_instants(query(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = _as_instants(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere
