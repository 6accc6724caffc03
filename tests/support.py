"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def canonical_rows(rows, ordered: bool = False):
    out = [tuple(_canon(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same columns and rows."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    expected = canonical_rows(rel.fetchall(), ordered)
    actual = canonical_rows(spark_rows(df), ordered)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        diff = [(a, e) for a, e in zip(actual, expected) if a != e][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
