"""Dating the hours from which a server answers more slowly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How much better a series must be explained, in units of its own noise, to be cut.
CUT_PENALTY = 3.0


def best_segments(values: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of a series begin, so that the weighted squares of the
    distances to each segment's mean, plus ``penalty`` for each cut, are smallest.

    Goes through the series once and keeps the places where the last segment may
    begin.  A place that is already worse than a cut here stays worse for good.
    """
    values = values - np.average(values, weights=weights)
    sums = [np.concatenate(([0.0], np.cumsum(weights * values**power))) for power in range(3)]
    size = len(values)
    # Cost and cuts of the best segmentation of the first hours, with a cut after them.
    cost, cuts = np.full(size + 1, -penalty), np.full(size + 1, -1)
    last = np.zeros(size + 1, np.int64)
    open_places = np.zeros(1, np.int64)
    for end in range(1, size + 1):
        weight, first, second = (total[end] - total[open_places] for total in sums)
        spread = cost[open_places] + np.maximum(second - first**2 / weight, 0)
        # Of equal costs the one with fewest cuts.
        best = np.lexsort((cuts[open_places], spread))[0]
        last[end] = open_places[best]
        cost[end], cuts[end] = spread[best] + penalty, cuts[open_places[best]] + 1
        open_places = np.append(open_places[spread <= cost[end]], end)
    starts = [int(last[size])]
    while starts[-1]:
        starts.append(int(last[starts[-1]]))
    return starts[::-1]


def _slower_hours(hours: pa.Table) -> pa.Table:
    hours = hours.sort_by("hour")
    values = np.log1p(hours.column("p50_us").to_numpy().astype(np.float64))
    weights = hours.column("requests").to_numpy().astype(np.float64)
    both = weights[1:] * weights[:-1] / (weights[1:] + weights[:-1])
    noise = float(np.mean(np.diff(values) ** 2 * both)) if len(values) > 1 else 0.0
    starts = best_segments(values, weights, CUT_PENALTY * noise * math.log(len(values))) if noise else [0]
    ends = [*starts[1:], len(values)]
    means = np.array([np.average(values[a:b], weights=weights[a:b]) for a, b in zip(starts, ends, strict=True)])
    slower = np.flatnonzero(np.diff(means) > 0) + 1
    at = pa.array(np.array(starts)[slower])
    return pa.table(
        {
            "server": hours.column("server").take(at),
            "slower_from": hours.column("hour").take(at),
            "hours": (np.array(ends) - np.array(starts))[slower],
            "before_us": np.expm1(means[slower - 1]),
            "after_us": np.expm1(means[slower]),
        }
    )


def server_slowdowns(hours: DataFrame) -> DataFrame:
    """``server, slower_from, hours, before_us, after_us`` from the median times per
    server and hour (``server, hour, p50_us, requests``).

    Each server's hours are cut where its usual time changes for longer than chance
    would have it; a row is a stretch that is slower than the one before.  A group is
    one server's hours, 24 rows a day, however many requests it had.
    """
    hours = hours.select("server", "hour", "p50_us", "requests")
    return hours.groupBy("server").applyInArrow(
        _slower_hours, "server STRING, slower_from TIMESTAMP, hours BIGINT, before_us DOUBLE, after_us DOUBLE"
    )
