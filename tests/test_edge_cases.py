"""Edge cases of parsing, splitting and thresholds on small hand-made rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linewise.functions import logline, text
from linewise.plans import marks, sales, weblog, words
from linewise.sources import storage
from support import canonical_rows, spark_rows

# Made-up access-log lines: the first eight fit the grammar, the last four do not.
LOG_LINES = [
    '192.0.2.1 - - [03/Mar/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 10',
    '192.0.2.1 - kim [03/Mar/2024:08:00:01 +0000] "GET /a?x=1 HTTP/1.1" 304 - "-" "agent one"',
    '192.0.2.2 - - [03/Mar/2024:08:00:02 +0000] "get /a HTTP/1.1" 399 12abc',
    '192.0.2.3 - - [03/Mar/2024:08:00:03 +0000] "POST /b HTTP/1.1" 400 -5',
    '192.0.2.10 - - [03/Mar/2024:08:00:04 +0000] "GET /c HTTP/1.1" 200 2000000000',
    '192.0.2.4 - - [03/Mar/2024:08:00:05 +0000] "GET /d HTTP/1.1" 200 2000000000',
    'host.example - - [not a date] "PUT /b HTTP/2" 999 2',
    '192.0.2.2 - - [03/Mar/2024:08:00:07 +0000] "GET /e HTTP/1.1" 500 0',
    '192.0.2.9 - - [03/Mar/2024:08:00:08 +0000] "GET /a" 200 10',
    '192.0.2.9 - - [03/Mar/2024:08:00:09 +0000] "GET /a b HTTP/1.1" 200 10',
    '192.0.2.9 - - [03/Mar/2024:08:00:10 +0000] "GET /a HTTP/1.1" 2000 10',
    '192.0.2.9 - - [03/Mar/2024:08:00:11 +0000] "GET /a HTTP/1.1" 200',
]


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([(v,) for v in LOG_LINES], "value string")


def test_log_grammar_keeps_exactly_the_valid_lines(spark, log_lines):
    valid = [r.value for r in weblog.valid_lines(log_lines).collect()]
    assert valid == LOG_LINES[:8]
    assert weblog.rejected_lines(log_lines).count() == 4


def test_log_fields_and_sizes(spark, log_lines):
    rows = weblog.parse_requests(log_lines, ()).collect()
    sizes = [r.response_size for r in rows]
    assert sizes == [10, 0, 12, 0, 2000000000, 2000000000, 2, 0]
    assert rows[2].method == "get" and rows[2].status == 399
    assert rows[1].resource == "/a?x=1" and rows[1].date_time == "03/Mar/2024:08:00:01 +0000"


def test_line_terminators_and_spaces_break_the_grammar(spark):
    base = '192.0.2.1 - - [03/Mar/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 10'
    cases = [base + "\r", " " + base, base + " ", base + "\u0085", base + ' "r" "a\tb"']
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = [r[0] for r in df.select(logline.is_valid_line(F.col("value"))).collect()]
    assert got == [False, False, False, False, True]


def test_log_summary_uses_bigint_and_skips_null_sizes(spark, log_lines):
    (row,) = weblog.summary(weblog.parse_requests(log_lines, ())).collect()
    assert (row.requests, row.errors) == (8, 3)
    assert row.error_pct == pytest.approx(37.5)
    assert row.total_bytes == 4_000_000_024
    assert row.avg_bytes == pytest.approx(500_000_003.0)

    huge = '192.0.2.1 - - [03/Mar/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 99999999999999999999'
    (row,) = weblog.summary(
        weblog.parse_requests(spark.createDataFrame([(huge,), (LOG_LINES[0],)], "value string"), ())
    ).collect()
    assert (row.requests, row.total_bytes, row.avg_bytes) == (2, 10, 10.0)


def test_empty_log_gives_zero_counts_and_null_ratios(spark, log_lines):
    bad_only = log_lines.where(~F.col("value").isin(LOG_LINES[:8]))
    (row,) = weblog.summary(weblog.parse_requests(bad_only, ())).collect()
    assert tuple(row) == (0, 0, None, 0, None)
    assert weblog.status_distribution(weblog.parse_requests(bad_only, ())).count() == 0


def test_rankings_break_ties_by_key(spark, log_lines):
    requests = weblog.parse_requests(log_lines, ())
    ips = [(r.rank, r.ip, r.requests) for r in weblog.top(requests, "ip", 5).collect()]
    assert ips == [(1, "192.0.2.1", 2), (2, "192.0.2.2", 2), (3, "192.0.2.10", 1), (4, "192.0.2.3", 1), (5, "192.0.2.4", 1)]
    res = [(r.rank, r.resource) for r in weblog.top(requests, "resource", 5).collect()]
    assert res == [(1, "/a"), (2, "/b"), (3, "/a?x=1"), (4, "/c"), (5, "/d")]
    methods = [(r.method, r.requests) for r in weblog.requests_by_method(requests).collect()]
    assert methods == [("GET", 5), ("POST", 1), ("PUT", 1), ("get", 1)]
    statuses = {r.status: r.pct for r in weblog.status_distribution(requests).collect()}
    assert statuses[200] == pytest.approx(37.5) and statuses[999] == pytest.approx(12.5)


def test_request_time_rejects_malformed_and_handles_offsets(spark):
    values = ["03/Mar/2024:08:00:00 +0530", "03/mar/2024:08:00:00 +0000", "30/Feb/2024:08:00:00 +0000", "3/Mar/2024:08:00:00 +0000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_seconds(logline.request_time(F.col("v")))).collect()]
    assert got == [1709433000, None, None, None]


# Made-up sales lines.
GOOD_SALES = [
    "2021-03-04 Fes Keyboard 100",
    "2021-11-30 Fes Mouse 50.25",
    "2022-01-02 Fes Screen 1e3",
    "2022-06-07 Beni-Mellal Cable 20 ignored",
    "2022-06-08 agadir Refund -5",
    "07/08/2022 Oujda Cable 8",
]
BAD_SALES = ["", "2022-01-01 Fes Cable", "2022-01-01 El Jadida Cable 5", "2022-01-01 Fes Cable 1,5", "   "]


def _sales_lines(spark, values):
    return spark.createDataFrame(
        [("f", i, None, v) for i, v in enumerate(values, 1)], "file_name string, line_no int, loaded_at timestamp, value string"
    )


def test_sales_totals_by_city_and_year(spark):
    parsed = sales.parse_sales(_sales_lines(spark, GOOD_SALES + BAD_SALES))
    by_city = [(r.city, r.total) for r in sales.by_city(parsed).collect()]
    assert by_city == [("Beni-Mellal", 20.0), ("Fes", 1150.25), ("Oujda", 8.0), ("agadir", -5.0)]
    by_year = [(r.city, r.year, r.total) for r in sales.by_city_year(parsed).collect()]
    assert by_year == [
        ("Beni-Mellal", "2022", 20.0),
        ("Fes", "2021", 150.25),
        ("Fes", "2022", 1000.0),
        ("Oujda", "07/08/2022", 8.0),
        ("agadir", "2022", -5.0),
    ]


def test_sales_bad_lines_have_reasons(spark):
    bad = sales.bad_lines(_sales_lines(spark, GOOD_SALES + BAD_SALES)).collect()
    assert [(r.value, r.reason) for r in bad] == [
        ("", "too_few_fields"),
        ("2022-01-01 Fes Cable", "too_few_fields"),
        ("2022-01-01 El Jadida Cable 5", "bad_price"),
        ("2022-01-01 Fes Cable 1,5", "bad_price"),
        ("   ", "too_few_fields"),
    ]


@pytest.mark.parametrize("bad", BAD_SALES)
def test_strict_sales_fail_even_for_a_count(spark, bad):
    strict = sales.require_all_good(_sales_lines(spark, GOOD_SALES + [bad]))
    with pytest.raises(Exception, match="unparsable sales line"):
        strict.count()


def test_strict_sales_pass_on_good_data(spark):
    assert sales.require_all_good(_sales_lines(spark, GOOD_SALES)).count() == len(GOOD_SALES)


def test_exact_totals_do_not_depend_on_partitioning(spark):
    values = [f"2023-01-01 X P {p}" for p in ("0.1", "0.2", "0.3")] * 50
    lines = _sales_lines(spark, values)
    totals = {sales.by_city(sales.parse_sales(lines.repartition(n))).first().total for n in (1, 3, 7)}
    assert totals == {30.0}


def test_positions_follow_byte_order(spark):
    rows = [("b", "2022", 1.0), ("B", "2022", 1.0), ("Oued-Semra", "2022", 1.0), ("Oued", "2023", 1.0), ("a", "2021", 1.0)]
    df = spark.createDataFrame(rows, "city string, year string, total double").repartition(3)
    got = [(r.position, r.city) for r in sales.sorted_by_key(df).collect()]
    assert got == [(1, "B"), (2, "Oued"), (3, "Oued-Semra"), (4, "a"), (5, "b")]


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("Go go go.", ["Go", "go", "go."]),
    ],
)
def test_tokens_follow_single_space_splitting(spark, line, tokens):
    df = spark.createDataFrame([("d", 1, line)], "doc_name string, line_no int, value string")
    got = [(r.position, r.word) for r in words.tokenize(df).collect()]
    assert got == list(enumerate(tokens, 1))


def test_folded_words_unify_case_accents_and_punctuation(spark):
    # Made-up line: a decomposed accent, a no-break space, a byte-order mark.
    line = "Cafe\u0301, CAF\u00c9 caf\u00e9!\u00a0\ufeffword\t\u00abWord\u00bb"
    df = spark.createDataFrame([(line,)], "value string")
    (row,) = df.select(text.folded_words(F.col("value")).alias("w")).collect()
    assert row.w == ["café", "café", "café", "word", "word"]


def test_marks_bonus_then_threshold(spark):
    df = spark.createDataFrame([(m,) for m in (10.5, 11.0, 11.0, 20.0, 10.75, None, float("nan"))], "mark double")
    got = sorted(r.mark for r in marks.passing(df, storage_level=None).collect())
    assert got == [12.0, 12.0, 21.0]
    kept = sorted(r.mark for r in marks.at_least(df).collect())
    assert kept == [20.0]


def test_passing_marks_are_computed_once_and_cached(spark):
    df = spark.createDataFrame([(m,) for m in (11.0, 15.0)], "mark double")
    result = marks.passing(df)
    try:
        assert result.count() == 2
        assert "InMemoryTableScan" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        result.unpersist()


def test_upserts_are_idempotent_and_order_free(spark, sf001):
    from linewise.sources import tables as raw

    lines = raw.sales_lines(spark, sf001)
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    empty = lines.limit(0).select("file_name", "line_no", "loaded_at", "value")
    one_go = sales.merge_deliveries(empty, lines)
    in_steps = sales.merge_deliveries(sales.merge_deliveries(empty, second), first)
    again = sales.merge_deliveries(one_go, lines)

    def rows(df):
        return canonical_rows(spark_rows(df))

    assert rows(one_go) == rows(in_steps) == rows(again)

    entries = raw.marks(spark, sf001)
    a, b = entries.randomSplit([0.5, 0.5], seed=5)
    current = marks.latest(entries)
    stepwise = marks.merge_entries(marks.latest(b), a)
    reapplied = marks.merge_entries(current, entries)
    assert rows(current) == rows(stepwise) == rows(reapplied)


def test_command_line_runs_a_query_and_a_job(spark, sf001):
    import pandas as pd

    from linewise.__main__ import main

    out = storage.fresh_path(spark, "cli")
    assert main(["query", "top_ips", sf001, f"{out}/top"]) == 0
    local = out[len("file:"):] if out.startswith("file:") else out
    assert list(pd.read_parquet(f"{local}/top")["rank"].sort_values()) == [1, 2, 3, 4, 5]
    assert main(["passing-marks", f"{sf001}/marks.parquet", f"{out}/passing"]) == 0
    assert pd.read_parquet(f"{local}/passing")["mark"].min() >= 12.0
