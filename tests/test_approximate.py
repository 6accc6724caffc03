"""Approximate queries checked against exact figures computed in DuckDB."""

from __future__ import annotations

import bisect

import pytest

from linewise.jobs import sales, sales_sql, weblog, weblog_sql, words, words_sql
from linewise.plans import weblog as plans


def _within_rank(values_sorted, v, q, eps=0.01):
    n = len(values_sorted)
    at_most = bisect.bisect_right(values_sorted, v)
    below = bisect.bisect_left(values_sorted, v)
    return v in values_sorted and at_most >= (q - eps) * n and below <= (q + eps) * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_clients_daily_within_five_percent(spark, table_set, request):
    con = request.getfixturevalue("duck" if table_set == "sf0.01" else "duck_odd")
    folder = request.getfixturevalue("sf001" if table_set == "sf0.01" else "odd")
    exact = {d: c for d, c, _ in con.sql(weblog_sql.DAILY_UNIQUE_CLIENTS).fetchall()}
    estimates = {r.day: r.clients_estimate for r in weblog.approx_distinct_clients_daily(spark, folder).collect()}
    assert set(estimates) == set(exact)
    for day, count in exact.items():
        assert abs(estimates[day] - count) <= 0.05 * count


def test_distinct_words_within_five_percent(spark, duck, sf001):
    exact = duck.sql(f"SELECT count(*) FROM ({words_sql.WORD_COUNT})").fetchall()[0][0]
    (row,) = words.approx_distinct_words(spark, sf001).collect()
    assert abs(row.words_estimate - exact) <= 0.05 * exact


def test_response_size_quantiles_rank_error(spark, duck, sf001):
    sizes = sorted(
        v for (v,) in duck.sql(f"SELECT response_size FROM ({weblog_sql.ACCESS_LOG_INGEST})").fetchall() if v is not None
    )
    rows = weblog.approx_response_size_quantiles(spark, sf001).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _within_rank(sizes, r.size, r.quantile)


def test_city_price_median_rank_error(spark, duck, sf001):
    prices = {}
    for city, price in duck.sql(f"SELECT city, price FROM ({sales_sql.SALES_INGEST})").fetchall():
        prices.setdefault(city, []).append(price)
    rows = sales.approx_city_price_median(spark, sf001).collect()
    assert {r.city for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.city])
        assert r.sales == len(values)
        assert _within_rank(values, r.median_price, 0.5)


def test_top_resources_bounds(spark, duck, sf001):
    exact = dict(duck.sql(weblog_sql.REQUESTS_BY_RESOURCE).fetchall())
    n = sum(exact.values())
    got = {r.resource: r.requests_estimate for r in weblog.approx_top_resources(spark, sf001).collect()}
    for resource, count in exact.items():
        if count >= 0.01 * n:
            assert resource in got
    for resource, estimate in got.items():
        assert exact[resource] >= 0.005 * n
        assert abs(estimate - exact[resource]) <= 0.001 * n


def test_frequent_resources_stand_out_of_a_long_tail(spark):
    # Made-up requests: three frequent resources and many that occur once.
    rows = [("/a",)] * 3000 + [("/b",)] * 2000 + [("/c",)] * 1200 + [(f"/tail/{i}",) for i in range(30_000)]
    requests = spark.createDataFrame(rows, "resource string").repartition(4)
    got = {r.resource: r.requests_estimate for r in plans.approx_top_resources(requests).collect()}
    truth = {"/a": 3000, "/b": 2000, "/c": 1200}
    assert set(got) == set(truth)
    assert all(abs(got[name] - count) <= 0.001 * len(rows) for name, count in truth.items())
