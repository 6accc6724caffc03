"""Totals of prices and sizes far outside the usual range."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from linewise.plans import sales, weblog

SCHEMA = "file_name STRING, line_no INT, loaded_at TIMESTAMP, value STRING"


def _lines(spark, values):
    rows = [("f", i, None, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def extreme(spark):
    # Made-up sales: one huge price, three tiny ones, and ordinary ones beside them.
    lines = ["2023-01-01 Big P 1e25", "2023-01-02 Big P 2.5", *["2023-01-01 Small P 4e-9"] * 3]
    return sales.parse_sales(_lines(spark, lines))


def test_every_total_counts_huge_and_tiny_prices(extreme):
    expected = {"Big": 1e25, "Small": pytest.approx(1.2e-8)}
    assert {r.city: r.total for r in sales.by_city(extreme).collect()} == expected
    report = {r.city: r.total for r in sales.city_report(extreme).where("year is null").collect()}
    assert report == expected
    assert {r.city: r.total for r in sales.city_share(extreme).collect()} == expected
    last = sales.running_total(extreme).groupBy("city").agg(F.max_by("running_total", "day").alias("total"))
    assert {r.city: r.total for r in last.collect()} == expected
    assert {r.city: r.total for r in sales.product_mix_by_city(extreme).collect()} == expected


def test_sizes_that_sum_past_bigint_do_not_stop_the_summary(spark):
    rows = [("a", "/x", "GET", 200, 9 * 10**18), ("b", "/x", "GET", 404, 9 * 10**18), ("b", "/y", "GET", 200, None)]
    requests = spark.createDataFrame(rows, "ip STRING, resource STRING, method STRING, status INT, response_size BIGINT")
    row = weblog.summary(requests).first()
    assert (row.requests, row.errors, row.total_bytes, row.avg_bytes) == (3, 1, None, 9e18)
    figures = {r.item: r.value for r in weblog.report(requests).where("section = 'summary'").collect()}
    assert figures == {
        "requests": 3.0,
        "errors": 1.0,
        "error_pct": pytest.approx(100 / 3),
        "total_bytes": 1.8e19,
        "avg_bytes": 9e18,
    }


def test_report_of_an_empty_log(spark):
    schema = "ip STRING, resource STRING, method STRING, status INT, response_size BIGINT"
    rows = weblog.report(spark.createDataFrame([], schema)).collect()
    assert {r.item: r.value for r in rows} == {
        "requests": 0.0, "errors": 0.0, "error_pct": None, "total_bytes": 0.0, "avg_bytes": None
    }
