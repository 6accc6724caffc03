"""Bans of client addresses that guess passwords."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linewise.functions import logline
from linewise.plans import alerts, weblog

COUNT_COLUMNS = "ip STRING, second BIGINT, requests BIGINT, refused BIGINT, logins BIGINT"


def counts_per_second(requests: DataFrame) -> DataFrame:
    """Requests, refused and successful login attempts per client and second.  The
    counts of separate sets of requests can simply be put together."""
    attempt = alerts.is_login_attempt()
    return weblog.timed_requests(requests).groupBy("ip", F.unix_seconds("request_time").alias("second")).agg(
        F.count("*").alias("requests"),
        F.count_if(attempt & F.col("status").isin(*alerts.REFUSED_STATUSES)).alias("refused"),
        F.count_if(attempt & ~logline.is_error(F.col("status"))).alias("logins"),
    )


class Guesses:
    """Refused logins of one client, in order of time, until they lead to a ban."""

    def __init__(self, limit: int, window: int, ban: int, free_from: int | None = None):
        self.limit, self.window, self.ban, self.free_from = limit, window, ban, free_from
        self.recent: deque[tuple[int, int]] = deque()

    def add(self, second: int, refused: int) -> int | None:
        """The number of refused logins that lead to a ban now, if they do."""
        if self.free_from is not None and second < self.free_from:
            return None
        self.recent.append((second, refused))
        while self.recent[0][0] < second - self.window:
            self.recent.popleft()
        failures = sum(n for _, n in self.recent)
        if failures < self.limit:
            return None
        self.recent.clear()
        self.free_from = second + self.ban
        return failures


def login_bans(counts: DataFrame, limit: int = 10, window_seconds: int = 600, ban_seconds: int = 3600) -> DataFrame:
    """Bans from ``counts_per_second``, with what each of them keeps out.

    A client is banned for ``ban_seconds`` once ``limit`` of its logins were refused
    within ``window_seconds``; then counting starts afresh.  The seconds with refused
    logins pass through a task in order, and only the last window of one client is
    held in memory.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = guesses = None
        for batch in batches:
            found = []
            for ip, second, refused in zip(batch["ip"], batch["second"], batch["refused"]):
                if ip != client:
                    client, guesses = ip, Guesses(limit, window_seconds, ban_seconds)
                failures = guesses.add(second, refused)
                if failures:
                    found.append((ip, second, second + ban_seconds, failures))
            yield pd.DataFrame(found, columns=["ip", "start", "end", "failures"])

    refused = counts.where("refused > 0").groupBy("ip", "second").agg(F.sum("refused").alias("refused"))
    bans = refused.repartition("ip").sortWithinPartitions("ip", "second").mapInPandas(
        find, "ip STRING, start BIGINT, end BIGINT, failures BIGINT"
    )

    # A ban touches at most two stretches of its own length.
    def stretch(second: str):
        return F.floor(F.col(second) / ban_seconds)

    touched = bans.withColumn("stretch", F.explode(F.sequence(stretch("start"), stretch("end"))))
    during = touched.join(counts.withColumn("stretch", stretch("second")), ["ip", "stretch"], "left")
    kept_out = (F.col("second") > F.col("start")) & (F.col("second") < F.col("end"))
    return during.groupBy("ip", "start", "end", "failures").agg(
        F.coalesce(F.sum(F.when(kept_out, F.col("requests"))), F.lit(0)).alias("blocked_requests"),
        F.coalesce(F.sum(F.when(kept_out, F.col("logins"))), F.lit(0)).alias("blocked_logins"),
    ).select(
        "ip", F.timestamp_seconds("start").alias("ban_start"), F.timestamp_seconds("end").alias("ban_end"),
        "failures", "blocked_requests", "blocked_logins",
    )


def announce_bans(
    requests: DataFrame, max_delay: str, limit: int = 10, window_seconds: int = 600, ban_seconds: int = 3600
) -> DataFrame:
    """Each ban of a stream of requests, as soon as it begins.

    For each client, Spark keeps the last ban's end and the fewer than ``limit`` refused
    logins that may still lead to another one.  A timer forgets the client once neither
    matters any more.  Refused logins that arrive more than ``max_delay`` late are not
    considered here; ``login_bans`` counts them.
    """

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seconds, free_from = state.get if state.exists else ([], None)
        arrived = sorted([*seconds, *(int(s) for batch in batches for s in batch["second"])])
        guesses = Guesses(limit, window_seconds, ban_seconds, free_from)
        found = []
        for second, same in groupby(arrived):
            failures = guesses.add(second, len(list(same)))
            if failures:
                found.append((key[0], pd.Timestamp(second, unit="s"), pd.Timestamp(second + ban_seconds, unit="s"), failures))
        state.update(([second for second, n in guesses.recent for _ in range(n)], guesses.free_from))
        state.setTimeoutTimestamp(1000 * max(arrived[-1] + window_seconds, guesses.free_from or 0))
        yield pd.DataFrame(found, columns=["ip", "ban_start", "ban_end", "failures"])

    refused = requests.where(alerts.is_login_attempt() & F.col("status").isin(*alerts.REFUSED_STATUSES))
    timed = weblog.timed_requests(refused).withWatermark("request_time", max_delay)
    return timed.select("ip", "request_time", F.unix_seconds("request_time").alias("second")).groupBy("ip").applyInPandasWithState(
        follow,
        "ip STRING, ban_start TIMESTAMP, ban_end TIMESTAMP, failures BIGINT",
        "seconds ARRAY<BIGINT>, free_from BIGINT",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
