"""Physical-plan properties the queries rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from linewise.jobs import marks, sales, weblog, words
from linewise.plans import sales as sales_plans
from linewise.sources import tables


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "query",
    [weblog.requests_by_ip, weblog.log_summary, weblog.top_resources, words.word_count, words.word_count_folded],
)
def test_log_and_text_queries_read_only_the_line(spark, sf001, query):
    text = _formatted(query(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    columns = {field.split(":")[0] for field in schema.split(",")}
    assert columns == {"value"}


@pytest.mark.parametrize(
    "query",
    [weblog.log_summary, weblog.requests_per_hour, sales.sales_by_city, words.word_count_folded, marks.marks_course_stats],
)
def test_no_python_evaluation(spark, sf001, query):
    assert "EvalPython" not in _plan(query(spark, sf001))


def test_global_top_k_keeps_k_rows_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(weblog.top_ips(spark, sf001))


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: weblog.top_ips_per_day(s, d),
        lambda s, d: sales_plans.latest_delivery(tables.sales_lines(s, d)),
        lambda s, d: marks.marks_course_stats(s, d),
    ],
)
def test_per_group_limits_run_before_the_shuffle(spark, sf001, build):
    assert "WindowGroupLimit" in _plan(build(spark, sf001))


def test_mark_threshold_reaches_the_scan(spark, sf001):
    assert "GreaterThanOrEqual(mark,12.0)" in _formatted(marks.marks_threshold(spark, sf001))


def test_counts_use_partial_aggregation(spark, sf001):
    plan = _plan(words.word_count(spark, sf001))
    assert plan.count("HashAggregate") >= 2
