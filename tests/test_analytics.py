"""Link ranking, clustering, bot scoring and forecasting, checked against
brute-force computations in plain Python on the same rows."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from linewise.jobs import sales, sales_sql, weblog, weblog_sql
from linewise.operators.pagerank import pagerank

_WS = " \t\n\x0b\x0c\r"
_TOKEN = f"[^{_WS}]+"
_LINE = re.compile(
    rf'({_TOKEN}) {_TOKEN} {_TOKEN} \[[^\]]+\] "{_TOKEN} ({_TOKEN}) {_TOKEN}" [0-9]{{3}} (?:[0-9]+|-)'
    "([^\r\n\x85\u2028\u2029]*)",
    re.S,
)


def _edges_by_python(con):
    edges = collections.Counter()
    for (value,) in con.sql("SELECT value FROM access_lines").fetchall():
        m = _LINE.fullmatch(value)
        if not m:
            continue
        tail = m.group(3)
        if not tail.startswith(' "') or '"' not in tail[2:]:
            continue
        ref = tail[2 : tail.index('"', 2)]
        if not (ref.startswith("http://") or ref.startswith("https://")):
            continue
        rest = ref.split("://", 1)[1]
        path = rest[rest.index("/"):] if "/" in rest else "/"
        src = path.split("?", 1)[0]
        dst = m.group(2).split("?", 1)[0]
        edges[(src, dst)] += 1
    return edges


def _pagerank_by_python(edges, damping=0.85):
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(float)
    for (s, _), w in edges.items():
        out[s] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - damping) / n)
        dangling = sum(rank[index[v]] for v in nodes if out[v] == 0)
        new += damping * dangling / n
        for (s, d), w in edges.items():
            new[index[d]] += damping * rank[index[s]] * w / out[s]
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank))


def test_referrer_link_rank_matches_power_iteration(spark, duck, sf001):
    expected = _pagerank_by_python(_edges_by_python(duck))
    got = {r.node: r.rank for r in weblog.referrer_link_rank(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, rel=1e-6, abs=1e-12)


def test_pagerank_spreads_dangling_rank(spark):
    # Made-up graph: a -> b, b -> c, c has no out-edges.
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], "src string, dst string, weight int")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    expected = _pagerank_by_python({("a", "b"): 1, ("b", "c"): 1})
    for node in "abc":
        assert got[node] == pytest.approx(expected[node], rel=1e-8)


def test_client_clusters_cover_every_client_once(spark, duck, sf001):
    clients = {ip for (ip, _) in duck.sql(weblog_sql.REQUESTS_BY_IP).fetchall()}
    rows = weblog.client_clusters(spark, sf001).collect()
    assert sorted(r.ip for r in rows) == sorted(clients)
    assert {r.cluster for r in rows} <= set(range(5))
    assert len({r.cluster for r in rows}) > 1


def test_bot_scores_rank_automated_clients_high(spark, sf001):
    rows = {r.ip: r for r in weblog.bot_client_scores(spark, sf001).collect()}
    scores = sorted(r.score for r in rows.values())
    median = scores[len(scores) // 2]
    assert all(0.0 < s < 1.0 for s in scores)
    # The monitoring probe and the crawler of the generated logs.
    for ip in ("10.255.0.9", "10.255.7.41"):
        assert rows[ip].score > median


def test_forecast_matches_least_squares(spark, duck, sf001):
    monthly = duck.sql(
        f"""WITH {sales_sql.CHECKED_CTE}
        SELECT city, year(day) * 12 + month(day) - 1 AS x, sum(CAST(price AS DECIMAL(28,8)))::DOUBLE AS y
        FROM dated WHERE day IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    ).fetchall()
    series = collections.defaultdict(list)
    for city, x, y in monthly:
        series[city].append((x, y))
    got = {r.city: r for r in sales.sales_forecast_by_city(spark, sf001).collect()}
    assert set(got) == set(series)
    assert len({r.month for r in got.values()}) == 1
    months = range(min(x for _, x, _ in monthly), max(x for _, x, _ in monthly) + 1)
    for city, points in series.items():
        totals = dict(points)
        slope, intercept = np.polyfit(np.array(months, dtype=float), [totals.get(x, 0.0) for x in months], 1)
        assert got[city].forecast_total == pytest.approx(intercept + slope * (months[-1] + 1), rel=1e-6, abs=1e-6)
        assert got[city].months_used == len(months)
