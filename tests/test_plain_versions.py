"""Queries against plain Python versions of what they compute, on whole small tables."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import re
from collections import Counter, defaultdict
from unicodedata import normalize
from urllib.parse import unquote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.functions import text
from linewise.jobs import sales, weblog
from linewise.operators.near_names import meant_names
from linewise.plans import networks, patterns, reach, search, slowdowns
from linewise.plans import sales as sales_plans
from linewise.plans import weblog as weblog_plans
from linewise.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain_meant(names: dict[str, int]) -> dict[str, tuple[str, int]]:
    found = {}
    for name, n in names.items():
        near = [(_distance(name, o), -m, o.encode(), o) for o, m in names.items() if o != name and m >= 10 * n]
        near = [c for c in near if c[0] <= 2]
        if near:
            found[name] = (min(near)[3], min(near)[0])
    return found


def test_meant_names_are_the_nearest_frequent_ones(spark):
    # Made-up names, of lengths on both sides of where long names begin.
    long, base = "Sidi-Bou-Othmane-el-Kebir", "Tamra"
    names = {"": 1, "a": 12, "é": 1, "ab": 300, "abc": 3, "cab": 40, base: 500, "Tmara": 3, "Tarma": 600, "Tamr": 60, "T": 2}
    for size in range(20, 31):
        word = (long + "-du-Nord")[:size]
        names |= {word: 1000 + size, f"x{word[:-1]}": 4, word[1:-1]: 9, f"{word[:9]}zz{word[9:]}": 7, f"{word[:9]}zzz{word[9:]}": 7}
    names |= {"y" * 3000: 50, "y" * 1500 + "z" + "y" * 1499: 2}
    rows = spark.createDataFrame(list(names.items()), "name STRING, n BIGINT")
    assert {r.name: (r.meant, r.distance) for r in meant_names(rows).collect()} == _plain_meant(names)


def test_city_corrections(spark, folder):
    good = sales_plans.parse_sales(tables.sales_lines(spark, folder), ()).collect()
    names = Counter(normalize("NFC", row.city) for row in good)
    totals = defaultdict(float)
    for row in good:
        totals[normalize("NFC", row.city)] += row.price
    expected = {n: (*c, names[n], pytest.approx(totals[n])) for n, c in _plain_meant(names).items()}
    found = sales.sales_city_corrections(spark, folder).collect()
    assert {r.city: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_corrected_sales_keep_every_row(spark, folder, tmp_path):
    path = tables.table_path(folder, "sales_lines")
    sales.correct_city_names(spark, path, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "sales")).groupBy("city").count().collect()
    names = Counter(normalize("NFC", r.city) for r in sales_plans.parse_sales(tables.sales_lines(spark, folder), ()).collect())
    meant = _plain_meant(names)
    expected = Counter()
    for name, n in names.items():
        expected[meant[name][0] if name in meant else name] += n
    assert {r.city: r["count"] for r in written} == expected


def test_price_changes(spark, folder):
    latest = sales_plans.latest_delivery(tables.sales_lines(spark, folder))
    rows = sales_plans.dated(sales_plans.parse_sales(latest, ("file_name", "line_no"))).collect()
    last, expected = {}, []
    for r in sorted(rows, key=lambda r: (r.day, r.file_name.encode(), r.line_no)):
        day, price = last.get((r.city, r.product), (None, None))
        change = None if day is None else r.price - price
        expected.append((r.file_name, r.line_no, r.day, r.city, r.product, r.price, day, price, change))
        last[r.city, r.product] = r.day, r.price
    assert sorted(map(tuple, sales.sales_price_changes(spark, folder).collect())) == sorted(expected)


def test_outage_visits(spark, folder):
    requests = weblog_plans.timed_requests(weblog_plans.parse_requests(tables.access_lines(spark, folder), ("server",)))
    by_client = defaultdict(list)
    for r in requests.select("ip", "request_time", "server").collect():
        by_client[r.ip].append((r.request_time, r.server))
    visits = []
    for ip, seen in by_client.items():
        seen.sort()
        starts = [i for i, s in enumerate(seen) if i == 0 or s[0] - seen[i - 1][0] > dt.timedelta(minutes=30)]
        visits += [(ip, seen[a:b]) for a, b in zip(starts, [*starts[1:], None])]
    expected = []
    for o in weblog.server_error_bursts(spark, folder).collect():
        over = o.burst_end + dt.timedelta(minutes=1)
        hit = []
        for ip, seen in visits:
            times = [time for time, server in seen if server == o.server]
            if times and times[0] < over and times[-1] >= o.burst_start:
                hit.append((ip, seen[-1][0] < over))
        expected.append((o.server, o.burst_start, o.burst_end, len(hit), len({ip for ip, _ in hit}), sum(left for _, left in hit)))
    assert sorted(map(tuple, weblog.outage_visits(spark, folder).collect())) == sorted(expected)


def test_clients_last_28_days(spark, folder):
    requests = weblog_plans.timed_requests(weblog_plans.parse_requests(tables.access_lines(spark, folder), ()))
    seen = defaultdict(set)
    for day, ip in requests.select(F.to_date("request_time"), "ip").distinct().collect():
        seen[day].add(ip)
    found = {r.day: r.clients_estimate for r in weblog.clients_last_28_days(spark, folder).collect()}
    first, last = min(seen), max(seen)
    assert sorted(found) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day, estimate in found.items():
        exact = len(set().union(*(seen[day - dt.timedelta(days=i)] for i in range(28))))
        assert math.isclose(estimate, exact, rel_tol=0.05)


def test_stored_days_merge_and_gaps_count_as_zero(spark):
    times = ["01/Mar/2026:10:00:00 +0000", "01/Mar/2026:11:00:00 +0000", "05/Mar/2026:10:00:00 +0000"]
    parts = [reach.daily_clients(spark.createDataFrame([(f"c{i}", t)], "ip STRING, date_time STRING")) for i, t in enumerate(times)]
    stored = parts[0].union(parts[1]).union(parts[2]).union(parts[0])
    found = reach.clients_up_to(stored, days=2).orderBy("day").collect()
    assert [r.clients_estimate for r in found] == [2, 2, 0, 0, 1]
    assert reach.clients_up_to(stored.limit(0)).count() == 0


def _plain_heavy(addresses):
    counts = Counter(addresses)
    total, own, found = sum(counts.values()), dict(counts), []
    for family, lengths in ((4, (32, 24, 16, 8)), (6, (128, 64, 48, 32))):
        for length in lengths:
            whole, outside = Counter(), Counter()
            members = defaultdict(list)
            for address in (a for a in counts if a.version == family):
                network = ipaddress.ip_network((address, length), strict=False)
                whole[network] += counts[address]
                outside[network] += own[address]
                members[network].append(address)
            for network, n in outside.items():
                if 100 * n >= total:
                    found.append((str(network), whole[network], n))
                    own |= dict.fromkeys(members[network], 0)
    return sorted(found)


def _address(text):
    try:
        return None if "%" in text or ("." in text and ":" in text) else ipaddress.ip_address(text)
    except ValueError:
        return None


def test_heavy_networks(spark, folder):
    rows = weblog_plans.parse_requests(tables.access_lines(spark, folder), ()).select("ip").collect()
    expected = _plain_heavy([a for r in rows if (a := _address(r.ip))])
    assert sorted(map(tuple, weblog.heavy_networks(spark, folder).collect())) == expected


def test_addresses_in_unusual_spellings(spark):
    texts = [
        "2001:DB8::1", "2001:db8:0:0:0:0:0:1", "2001:0db8::0001", "::", "::1", "1::", "1:0:0:2:0:0:0:3", "1:2:3:4:5:6:7::", "0:1:0:1:0:1:0:1",
        "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", ":1:2:3:4:5:6:7", "12345::", "g::", "1:2:3:4:5:6:7:8::",
        "10.0.0.1", "10.0.0.01", "256.1.1.1", "10.0.0", "10.0.0.1.2", "host", "", "0.0.0.0", "fe80::a:0:0:b",
    ]
    found = networks.heavy_networks(spark.createDataFrame([(t,) for t in texts], "ip STRING")).collect()
    assert sorted(map(tuple, found)) == _plain_heavy([a for t in texts if (a := _address(t))])
    assert networks.heavy_networks(spark.createDataFrame([("host",)], "ip STRING")).count() == 0


def _plain_patterns(rows, percent=1):
    found = []

    def divide(group, place, pattern):
        branches = defaultdict(list)
        for row in group:
            tokens = re.sub("[0-9]+", "#", row.value).split(" ")
            branches[tokens[place] if place < len(tokens) else None].append(row)
        rest = []
        for token, part in branches.items():
            if token is None:
                finish(part, pattern)
            elif token == "*" or 100 * len(part) < percent * len(rows):
                rest += part
            else:
                divide(part, place + 1, [*pattern, token])
        if rest:
            (finish if 100 * len(rest) < percent * len(rows) else lambda g, p: divide(g, place + 1, p))(rest, [*pattern, "*"])

    def finish(group, pattern):
        times = [r.received_at for r in group]
        example = min((r.value for r in group), key=str.encode)
        found.append((" ".join(pattern), len(group), len({r.server for r in group}), min(times), max(times), example))

    if rows:
        divide(rows, 0, [])
    return sorted(found)


def test_reject_patterns(spark, folder):
    rows = weblog_plans.rejected_lines(tables.access_lines(spark, folder)).collect()
    assert sorted(map(tuple, weblog.reject_patterns(spark, folder).collect())) == _plain_patterns(rows)


def test_patterns_of_odd_lines(spark):
    values = ["", " ", "a", "a 12", "a 7 ", "a *", "* b", "* c", "b 1 x", "b 22 y", "b 3 z z", "c"] * 2 + ["a 12"] * 9
    rows = [("s" + str(i % 3), dt.datetime(2026, 3, 1, 0, i), value) for i, value in enumerate(values)]
    lines = spark.createDataFrame(rows, "server STRING, received_at TIMESTAMP, value STRING")
    for percent in (5, 10, 30):
        found = patterns.line_patterns(lines, percent).collect()
        assert sorted(map(tuple, found)) == _plain_patterns(lines.collect(), percent)
    assert patterns.line_patterns(lines.limit(0)).count() == 0


def _plain_segments(values, weights, penalty):
    """The best segmentation by trying every last segment of every beginning."""

    def cost(a, b):
        mean = np.average(values[a:b], weights=weights[a:b])
        return float((weights[a:b] * (values[a:b] - mean) ** 2).sum())

    best = [(-penalty, [])]
    for end in range(1, len(values) + 1):
        best.append(min((best[a][0] + penalty + cost(a, end), [*best[a][1], a]) for a in range(end)))
    return best[-1]


def test_segments_are_the_best_ones():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 40, 90):
        values = np.repeat(rng.normal(9, 1, size), rng.integers(1, 12, size))[:size] + rng.normal(0, 0.2, size)
        weights = rng.integers(1, 500, size).astype(float)
        for penalty in (0.5, 20.0, 400.0):
            assert slowdowns.best_segments(values, weights, penalty) == _plain_segments(values, weights, penalty)[1]


def test_server_slowdowns(spark, folder):
    by_server = defaultdict(list)
    for r in weblog.latency_percentiles(spark, folder).collect():
        by_server[r.server].append((r.hour, math.log(1 + r.p50_us), r.requests))
    expected = []
    for server, rows in by_server.items():
        hours, y, w = zip(*sorted(rows))
        noise = [(a - b) ** 2 * v * u / (v + u) for a, b, v, u in zip(y, y[1:], w, w[1:])]
        penalty = 3 * sum(noise) / max(len(noise), 1) * math.log(len(y))
        y, w = np.array(y), np.array(w, float)
        starts = _plain_segments(y, w, penalty)[1] if penalty else [0]
        means = [np.average(part, weights=v) for part, v in zip(np.split(y, starts[1:]), np.split(w, starts[1:]))]
        for i in range(1, len(starts)):
            if means[i] > means[i - 1]:
                size = [*starts[1:], len(y)][i] - starts[i]
                expected.append((server, hours[starts[i]], size, *(pytest.approx(math.exp(m) - 1) for m in means[i - 1 : i + 1])))
    found = sorted(map(tuple, weblog.server_slowdowns(spark, folder).collect()))
    assert found == sorted(expected, key=lambda row: row[:2]) and found


def test_a_steady_server_has_no_slowdown(spark):
    rows = [("s", dt.datetime(2026, 3, 1, i), 500, 10) for i in range(9)] + [("t", dt.datetime(2026, 3, 1), 7, 1)]
    hours = spark.createDataFrame(rows, "server STRING, hour TIMESTAMP, p50_us BIGINT, requests BIGINT")
    assert slowdowns.server_slowdowns(hours).count() == slowdowns.server_slowdowns(hours.limit(0)).count() == 0


def _folded(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i INT, value STRING")
    return [r.words for r in rows.select("i", text.folded_words(F.col("value")).alias("words")).orderBy("i").collect()]


def _plain_search(spark, resources, lines):
    values = []
    for resource in resources:
        if resource.startswith("/search?"):
            given = [p[2:] for p in resource[8:].split("&") if p == "q" or p.startswith("q=")]
            values += [unquote_plus(value) for value in given[:1]]
    searches = Counter(" ".join(words) for words in _folded(spark, values) if words)
    sizes = {len(phrase.split(" ")) for phrase in searches}
    length, occurrences = Counter(), defaultdict(Counter)
    for (name, _), words in zip(lines, _folded(spark, [value for _, value in lines])):
        length[name] += len(words)
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (phrase := " ".join(words[i : i + size])) in searches:
                    occurrences[phrase][name] += 1
    expected, mean = [], sum(length.values()) / max(len(length), 1)
    for phrase, docs in occurrences.items():
        rarity = math.log(1 + (len(length) - len(docs) + 0.5) / (len(docs) + 0.5))
        scored = [(-rarity * 2.2 * f / (f + 0.3 + 0.9 * length[name] / mean), name, f) for name, f in docs.items()]
        scored.sort(key=lambda s: (float(f"{s[0]:.10g}"), s[1].encode()))
        expected += [(phrase, i, name, searches[phrase], f, pytest.approx(-s)) for i, (s, name, f) in enumerate(scored[:10], 1)]
    return sorted(expected, key=lambda row: row[:2])


def test_site_search_results(spark, folder):
    resources = [r.resource for r in weblog_plans.parse_requests(tables.access_lines(spark, folder), ()).select("resource").collect()]
    lines = [tuple(r) for r in tables.text_lines(spark, folder).select("doc_name", "value").collect()]
    found = sorted(map(tuple, weblog.site_search_results(spark, folder).collect()))
    assert found == _plain_search(spark, resources, lines) and found


def test_searches_of_odd_spelling(spark):
    resources = ["/search?q=Red+%C3%89t%C3%A9", "/search?page=2&q=red&q=blue", "/search?q", "/search?q=%2B", "/search?x=q=red", "/find?q=red"]
    lines = [("a", "red red, RED été"), ("a", ""), ("b", "blue"), ("c", "(red) e\u0301te\u0301 red")]
    requests = spark.createDataFrame([(r,) for r in resources], "resource STRING")
    texts = spark.createDataFrame(lines, "doc_name STRING, value STRING")
    found = sorted(map(tuple, search.search_results(requests, texts).collect()))
    assert found == _plain_search(spark, resources, lines) and len(found) == 4
    assert search.search_results(requests.limit(0), texts).count() == 0
    assert search.search_results(requests, texts.limit(0)).count() == 0
