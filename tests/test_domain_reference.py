"""Sales, word and mark queries against their reference SQL, on a generated
table set and on the set with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from linewise.jobs import marks, marks_sql, sales, sales_sql, words, words_sql
from support import assert_same

CASES = [
    (sales.sales_ingest, sales_sql.SALES_INGEST, False),
    (sales.sales_bad_lines, sales_sql.SALES_BAD_LINES, False),
    (sales.sales_by_city, sales_sql.SALES_BY_CITY, True),
    (sales.sales_by_city_year, sales_sql.SALES_BY_CITY_YEAR, True),
    (sales.sales_year, sales_sql.SALES_YEAR, False),
    (sales.sort_by_key, sales_sql.SORT_BY_KEY, True),
    (sales.sales_city_report, sales_sql.SALES_CITY_REPORT, False),
    (sales.report_lines_export, sales_sql.REPORT_LINES_EXPORT, True),
    (sales.sales_by_product, sales_sql.SALES_BY_PRODUCT, False),
    (sales.sales_monthly_by_city, sales_sql.SALES_MONTHLY_BY_CITY, False),
    (sales.sales_city_year_rollup, sales_sql.SALES_CITY_YEAR_ROLLUP, False),
    (sales.sales_city_share, sales_sql.SALES_CITY_SHARE, False),
    (sales.sales_yoy_growth, sales_sql.SALES_YOY_GROWTH, False),
    (sales.sales_running_total, sales_sql.SALES_RUNNING_TOTAL, False),
    (sales.top_cities_per_year, sales_sql.TOP_CITIES_PER_YEAR, False),
    (sales.sales_by_city_normalized, sales_sql.SALES_BY_CITY_NORMALIZED, False),
    (sales.sales_price_stats_by_city, sales_sql.SALES_PRICE_STATS_BY_CITY, False),
    (sales.sales_file_quality, sales_sql.SALES_FILE_QUALITY, False),
    (sales.sales_latest_delivery, sales_sql.SALES_LATEST_DELIVERY, False),
    (sales.sales_weekday_profile, sales_sql.SALES_WEEKDAY_PROFILE, False),
    (sales.sales_product_mix_by_city, sales_sql.SALES_PRODUCT_MIX_BY_CITY, False),
    (sales.sales_forecast_by_city, sales_sql.SALES_FORECAST_BY_CITY, False),
    (words.tokenize, words_sql.TOKENIZE, False),
    (words.word_count, words_sql.WORD_COUNT, False),
    (words.word_count_folded, words_sql.WORD_COUNT_FOLDED, False),
    (words.top_words, words_sql.TOP_WORDS, True),
    (words.word_document_frequency, words_sql.WORD_DOCUMENT_FREQUENCY, False),
    (words.bigram_count, words_sql.BIGRAM_COUNT, False),
    (words.document_stats, words_sql.DOCUMENT_STATS, False),
    (marks.marks_shift, marks_sql.MARKS_SHIFT, False),
    (marks.marks_threshold, marks_sql.MARKS_THRESHOLD, False),
    (marks.marks_passing_report, marks_sql.MARKS_PASSING_REPORT, False),
    (marks.marks_validate, marks_sql.MARKS_VALIDATE, False),
    (marks.marks_latest_upsert, marks_sql.MARKS_LATEST_UPSERT, False),
    (marks.marks_course_stats, marks_sql.MARKS_COURSE_STATS, False),
    (marks.marks_rank_in_course, marks_sql.MARKS_RANK_IN_COURSE, False),
    (marks.marks_grade_histogram, marks_sql.MARKS_GRADE_HISTOGRAM, False),
    (marks.marks_term_progress, marks_sql.MARKS_TERM_PROGRESS, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf001, query, sql, ordered):
    assert_same(query(spark, sf001), duck, sql, ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, duck_odd, odd, query, sql, ordered):
    assert_same(query(spark, odd), duck_odd, sql, ordered)
