"""Bucketed sessionisation against a brute-force sessioniser."""

from __future__ import annotations

import datetime as dt
import random

from linewise.plans import weblog

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
GAP = dt.timedelta(minutes=30)


def _line(ip: str, when: dt.datetime, resource: str, status: int) -> str:
    return f'{ip} - - [{when.strftime("%d/%b/%Y:%H:%M:%S")} +0000] "GET {resource} HTTP/1.1" {status} 10'


def _brute_force(events):
    sessions = []
    by_ip = {}
    for ip, when, resource, status in events:
        by_ip.setdefault(ip, []).append((when, resource, status))
    for ip, rows in by_ip.items():
        rows.sort()
        current = None
        for when, resource, status in rows:
            if current is None or when - current["end"] > GAP:
                current = {"ip": ip, "start": when, "end": when, "n": 0, "e": 0, "res": set()}
                sessions.append(current)
            current["end"] = when
            current["n"] += 1
            current["e"] += status >= 400
            current["res"].add(resource)
    return sorted((s["ip"], s["start"], s["end"], s["n"], s["e"], len(s["res"])) for s in sessions)


def test_sessions_match_brute_force_with_a_hot_client(spark):
    # Made-up traffic: one client sends a third of all requests, some gaps are
    # exactly 30 minutes (no split) and some 30 minutes and one second (split).
    rng = random.Random(11)
    events = []
    when = T0
    for i in range(600):
        step = rng.choice([dt.timedelta(seconds=40), GAP, GAP + dt.timedelta(seconds=1), dt.timedelta(minutes=7)])
        when += step
        events.append(("10.9.9.9", when, f"/r{i % 3}", rng.choice([200, 200, 404, 500])))
    for c in range(40):
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 3000))
        for i in range(30):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 31, 45]))
            events.append((f"10.0.0.{c}", t, f"/p{rng.randrange(5)}", rng.choice([200, 302, 404])))
    rows = [("f", i, _line(ip, w, r, s)) for i, (ip, w, r, s) in enumerate(events)]
    requests = weblog.parse_requests(
        spark.createDataFrame(rows, "file_name string, line_no bigint, value string"), ("file_name", "line_no")
    )
    got = sorted(
        (r.ip, r.session_start, r.session_end, r.requests, r.errors, r.distinct_resources)
        for r in weblog.client_sessions(requests).collect()
    )
    assert got == _brute_force(events)
    # Steps inside sessions add up to requests minus sessions.
    steps = sum(r.steps for r in weblog.next_resource_pairs(requests).collect())
    assert steps == len(events) - len(got)
