"""Troubles, visits, serving times and the jobs on plain files, against reference
SQL and on small rows made up for the test."""

from __future__ import annotations

import pytest

from linewise.__main__ import JOBS
from linewise.functions import logline
from linewise.jobs import insights_sql, marks, sales, weblog, words
from linewise.operators.percentiles import exact_percentiles
from linewise.plans import latency, logtext
from support import assert_same
from pyspark.sql import functions as F

CASES = [
    (weblog.server_error_bursts, insights_sql.SERVER_ERROR_BURSTS),
    (weblog.guessed_logins, insights_sql.GUESSED_LOGINS),
    (weblog.checkout_funnel, insights_sql.CHECKOUT_FUNNEL),
    (weblog.related_products, insights_sql.RELATED_PRODUCTS),
    (weblog.client_retention, insights_sql.CLIENT_RETENTION),
    (weblog.broken_links, insights_sql.BROKEN_LINKS),
    (weblog.latency_percentiles, insights_sql.LATENCY_PERCENTILES),
    (weblog.slow_resources, insights_sql.SLOW_RESOURCES),
    (weblog.peak_concurrency, insights_sql.PEAK_CONCURRENCY),
    (sales.city_price_outliers, insights_sql.CITY_PRICE_OUTLIERS),
    (marks.student_term_results, insights_sql.STUDENT_TERM_RESULTS),
    (words.document_keywords, insights_sql.DOCUMENT_KEYWORDS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf001, query, sql):
    assert_same(query(spark, sf001), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, duck_odd, odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql)


def test_percentiles_are_ranks_of_the_whole_group(spark):
    values = [v * 1000 for v in range(1, 201)]
    counts = spark.createDataFrame([("a", v, 1) for v in values] + [("b", 7, 3)], "k string, v bigint, n bigint")
    found = {row.k: row for row in exact_percentiles(counts, ["k"], "v", {"p50": 50, "p95": 95, "p99": 99}).collect()}
    assert (found["a"].p50, found["a"].p95, found["a"].p99) == (100_000, 190_000, 198_000)
    assert (found["b"].p50, found["b"].p99) == (7, 7)


def _line(second: int, taken: str, tail: str = "") -> str:
    return f'10.0.0.1 - - [01/Mar/2026:00:00:{second:02d} +0000] "GET /a HTTP/1.1" 200 12{tail} {taken}'


def test_time_taken_is_the_last_whole_number(spark):
    lines = [_line(0, "15"), _line(0, "15", ' "-" "x 9"'), _line(0, "-"), _line(0, "1.5"), _line(0, "5 "), _line(0, "1" * 13), _line(0, "5", "ab")]
    found = spark.createDataFrame([(v,) for v in lines], "value string").select(logline.time_taken(F.col("value")))
    assert [row[0] for row in found.collect()] == [15, 15, None, None, None, None, None]


def test_a_request_that_ends_as_another_begins_does_not_overlap(spark):
    rows = [("s", "f", i, None, line) for i, line in enumerate([_line(0, "1000000"), _line(1, "5"), _line(1, "0")])]
    found = latency.peak_concurrency(spark.createDataFrame(rows, "server string, file_name string, line_no bigint, received_at timestamp, value string"))
    assert [row.peak for row in found.collect()] == [1]


def test_ratios_are_rounded_from_their_exact_value(spark):
    rows = [(1, 8), (2469, 200), (5, 1000), (0, 0), (1996, 1000), (9 * 10**18, 1), (2**63 - 1, 1)]
    found = spark.createDataFrame(rows, "a bigint, b bigint").select(logtext.two_decimals(F.col("a"), F.col("b"))).collect()
    assert [row[0] for row in found] == ["0.13", "12.35", "0.01", "0.00", "2.00", "9000000000000000000.00", "9223372036854775807.00"]


def test_log_report_from_plain_files(spark, tmp_path):
    (tmp_path / "in" / "web").mkdir(parents=True)
    (tmp_path / "in" / "a.log").write_text(_line(0, "1") + "\nnot a log line\n")
    (tmp_path / "in" / "web" / "b.log").write_text(_line(1, "1").replace(" 200 ", " 404 ") + "\n")
    lines = JOBS["log-text-report"](spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("line_no").collect()
    text = [row.value for row in lines]
    assert text[:5] == [
        "Nombre total de requêtes : 2", "Nombre total d'erreurs (code >= 400) : 1", "Pourcentage d'erreurs : 50.00%", "", "1. 10.0.0.1 : 2 requêtes",
    ]
    assert text[-1] == "  GET : 2 requêtes"
    assert [row.line_no for row in lines] == list(range(1, len(text) + 1))
    written = "".join(path.read_text() for path in sorted((tmp_path / "out").glob("part-*")))
    assert written.splitlines() == text


def test_strict_sales_report_writes_nothing_on_a_bad_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.txt").write_text("2024-01-02 Kelmane Lamp 2.5\n2025-01-02 Kelmane Lamp 1\n")
    found = JOBS["strict-sales-report"](spark, str(tmp_path / "in"), str(tmp_path / "good"))
    assert [tuple(row) for row in found.collect()] == [("Kelmane", None, 3.5), ("Kelmane", "2024", 2.5), ("Kelmane", "2025", 1.0)]
    (tmp_path / "in" / "two.txt").write_text("2025-01-02 Kelmane Lamp N/A\n")
    with pytest.raises(Exception, match="unparsable sales line"):
        JOBS["strict-sales-report"](spark, str(tmp_path / "in"), str(tmp_path / "bad"))
    assert not list((tmp_path / "bad").glob("**/*.parquet"))
