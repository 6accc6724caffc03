"""Login bans, checkout credit and course leniency against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.functions import logline
from linewise.jobs import marks, weblog
from linewise.operators import blocks
from linewise.plans import bans, credit
from linewise.plans import marks as mark_plans
from linewise.plans import weblog as weblog_plans
from linewise.plans.leniency import course_leniency
from linewise.sources import tables
from linewise.streaming import access


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _plain_bans(rows, limit, window, ban):
    """Bans from (ip, second, requests, refused, logins) rows, by trying every second."""
    found = []
    for ip in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == ip)
        free_from = float("-inf")
        for now in sorted({r[1] for r in own if r[3]}):
            failures = sum(r[3] for r in own if max(free_from, now - window) <= r[1] <= now)
            if now >= free_from and failures >= limit:
                free_from = now + ban
                inside = [r for r in own if now < r[1] < free_from]
                found.append((ip, now, free_from, failures, sum(r[2] for r in inside), sum(r[4] for r in inside)))
    return sorted(found)


def _found_bans(df):
    seconds = df.withColumns({c: F.unix_seconds(c) for c in ("ban_start", "ban_end")})
    return sorted(tuple(r) for r in seconds.collect())


def test_bans_of_dense_attempts(spark):
    # Made-up attempts, so close together that bans follow each other and meet at their ends.
    rng = random.Random(3)
    rows = []
    for _ in range(2500):
        refused, logins = rng.choice([(0, 0), (1, 0), (2, 0), (0, 1)])
        rows.append((f"10.0.0.{rng.randrange(4)}", rng.randrange(-300, 3000), refused + logins + rng.randrange(2), refused, logins))
    counts = spark.createDataFrame(rows, bans.COUNT_COLUMNS)
    found = _found_bans(bans.login_bans(counts, limit=4, window_seconds=10, ban_seconds=60))
    assert found == _plain_bans(rows, 4, 10, 60) and len(found) > 50


def test_bans_of_a_log(spark, folder):
    counts = bans.counts_per_second(weblog_plans.parse_requests(tables.access_lines(spark, folder), ()))
    rows = [tuple(r) for r in counts.collect()]
    for limit in (2, 10):
        assert _found_bans(bans.login_bans(counts, limit)) == _plain_bans([r for r in rows if r[0] in {q[0] for q in rows if q[3]}], limit, 600, 3600)


def test_no_bans_without_requests(spark):
    assert bans.login_bans(spark.createDataFrame([], bans.COUNT_COLUMNS)).count() == 0


def _plain_credit(rows):
    """Credits from (ip, time, referrer, path, status), removing one page after the other."""
    per_ip = defaultdict(list)
    for ip, time, referrer, path, status in rows:
        per_ip[ip].append((time, referrer.split("?")[0] if referrer.startswith(("http://", "https://")) else "", path == "/checkout" and status < 400))
    visits = []
    for own in per_ip.values():
        last = None
        for r in sorted(own):
            if last is None or r[0] - last > 1800:
                visits.append([])
            visits[-1].append(r)
            last = r[0]
    counts, sessions, bought = Counter(), Counter(), 0
    for visit in visits:
        paid = min((t for t, _, c in visit if c), default=None)
        path = [r for t, r, _ in visit if r and (paid is None or t <= paid)]
        if path:
            sessions.update(set(path))
            bought += paid is not None
            path = ["start", *path, "left" if paid is None else "bought"]
            counts.update(zip(path, path[1:]))
    names = ["start", *sorted(sessions)]
    place = {name: i for i, name in enumerate(names)}
    chain, buys, totals = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for (a, b), n in counts.items():
        totals[place[a]] += n
        if b in place:
            chain[place[a], place[b]] = n
        elif b == "bought":
            buys[place[a]] = n
    chain, buys = chain / totals[:, None], buys / totals
    chance = np.linalg.solve(np.eye(len(names)) - chain, buys)[0]
    effects = {}
    for name in names[1:]:
        without = chain.copy()
        without[:, place[name]] = 0
        effects[name] = 1 - np.linalg.solve(np.eye(len(names)) - without, buys)[0] / chance if bought else 0
    whole = sum(effects.values())
    return {n: (sessions[n], e, bought * e / whole if bought else 0) for n, e in effects.items()}, bought


def test_checkout_credit(spark, folder):
    parsed = weblog_plans.timed_requests(weblog_plans.parse_requests(tables.access_lines(spark, folder), ("value",)))
    rows = parsed.select(
        "ip", F.unix_seconds("request_time"), logline.referrer(F.col("value")), logline.resource_path(F.col("resource")), "status"
    ).collect()
    expected, bought = _plain_credit([tuple(r) for r in rows])
    found = {r.referrer: tuple(r)[1:] for r in weblog.referrer_checkout_credit(spark, folder).collect()}
    assert found.keys() == expected.keys() and bought > 0
    assert all(found[name] == pytest.approx(expected[name], abs=1e-9) for name in expected)
    assert sum(c for _, _, c in found.values()) == pytest.approx(bought)


def _line(ip: str, minute: int, path: str, referrer: str, status: int = 200) -> str:
    return f'{ip} - - [01/Mar/2024:{minute // 60:02}:{minute % 60:02}:00 +0000] "GET {path} HTTP/1.1" {status} 5 "{referrer}" "x"'


def test_credit_of_long_visits_and_of_none_that_buy(spark):
    # Made-up visits that last for several buckets of time and come back to the same pages.
    rng = random.Random(5)
    rows = []
    for visitor in range(60):
        minute = 0
        for _ in range(rng.randrange(1, 25)):
            minute += rng.choice([0, 0, 1, 9, 30, 31])
            path = rng.choice(["/a", "/b", "/checkout?x=1"])
            referrer = rng.choice(["-", "http://a.org/?q=1", "http://a.org/", "https://b.org/x", "http://c.org", "ftp://d.org"])
            rows.append((f"ip{visitor}", minute, path, referrer, rng.choice([200, 302, 500])))
    plain = [(ip, 60 * m, ref, path.split("?")[0], status) for ip, m, path, ref, status in rows]
    for only in (plain, [r for r in plain if r[3] != "/checkout"]):
        kept = {r[3] for r in only}
        lines = [(_line(*r),) for r in rows if r[2].split("?")[0] in kept]
        found = credit.referrer_checkout_credit(spark.createDataFrame(lines, "value STRING")).collect()
        expected, _ = _plain_credit(only)
        assert {r.referrer: tuple(r)[1:] for r in found} == {n: pytest.approx(e, abs=1e-9) for n, e in expected.items()}


def test_visits_between_states_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SIDE", 4)
    rng = np.random.default_rng(1)
    chain = rng.random((10, 10)) * (rng.random((10, 10)) < 0.4)
    chain /= chain.sum(1, keepdims=True) + 0.05
    entries = [(int(i), int(j), float(chain[i, j])) for i, j in zip(*chain.nonzero())]
    matrix = blocks.from_entries(spark.createDataFrame(entries, "row BIGINT, col BIGINT, value DOUBLE"))
    found = np.zeros((10, 10))
    for r in blocks.to_entries(blocks.expected_visits(matrix)).collect():
        found[r.row, r.col] = r.value
    np.testing.assert_allclose(found, np.linalg.inv(np.eye(10) - chain) - np.eye(10), rtol=1e-9, atol=1e-12)


def test_course_leniency(spark, folder):
    rows = mark_plans.usable(mark_plans.latest(tables.marks(spark, folder))).collect()
    students, courses = ({v: i for i, v in enumerate(sorted({r[c] for r in rows}))} for c in ("student_id", "course_key"))
    design = np.zeros((len(rows), len(students) + len(courses)))
    values = np.array([r.mark for r in rows])
    for i, r in enumerate(rows):
        design[i, students[r.student_id]] = design[i, len(students) + courses[r.course_key]] = 1
    solved = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (values - values.mean()))
    found = {r.course_key: r for r in marks.course_leniency(spark, folder).collect()}
    assert found.keys() == courses.keys()
    for course, i in courses.items():
        own = [r.mark for r in rows if r.course_key == course]
        assert found[course].marked == len(own) and found[course].mean_mark == pytest.approx(np.mean(own))
        assert found[course].leniency == pytest.approx(solved[len(students) + i], abs=1e-6)


def test_no_leniency_without_marks(spark, folder):
    none = tables.marks(spark, folder).limit(0)
    assert course_leniency(mark_plans.latest(none)).count() == 0


def _land(spark, folder: str, attempts: list[tuple[str, int, int]]) -> None:
    """Adds made-up login attempts (client, minute, status) to the arriving lines."""
    lines = [_line(ip, minute, "/login", "-", status).replace("GET", "POST") for ip, minute, status in attempts]
    rows = spark.createDataFrame([("web", "f", line) for line in lines], "server STRING, file_name STRING, value STRING")
    rows = rows.withColumns({"line_no": F.monotonically_increasing_id(), "received_at": F.current_timestamp()})
    rows.write.mode("append").parquet(folder)


def test_bans_are_announced_across_restarts_and_idle_clients_forgotten(spark, tmp_path):
    landing, store, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "store", "alerts", "checkpoint"))
    known = []
    for attempts in (
        [("a", 1, 401)] * 6 + [("b", 1, 403)] * 9 + [("c", 2, 200)],
        [("a", 3, 401)] * 4 + [("a", 4, 401), ("a", 5, 200)],
        [("c", 300, 401)],
        [("c", 301, 401)],
    ):
        _land(spark, landing, attempts)
        queries = access.start_login_bans(spark, landing, store, alerts, checkpoint)
        for query in queries:
            query.processAllAvailable()
            query.stop()
        known.append(queries[1].lastProgress["stateOperators"][0]["numRowsTotal"])
    announced = spark.read.parquet(alerts).select("ip", F.minute("ban_start"), F.minute("ban_end"), "failures").collect()
    assert [tuple(r) for r in announced] == [("a", 3, 3, 10)]
    assert [tuple(r)[3:] for r in access.read_login_bans(spark, store).collect()] == [(10, 2, 1)]
    assert known[1] == 2 and known[-1] == 1
