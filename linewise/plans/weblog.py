"""Web access-log analysis as DataFrame functions.

``parse_requests`` turns raw lines into the typed request table; every other
function takes that table (or the raw lines) and returns a lazy DataFrame.
Counts and bytes are BIGINT, ratios DOUBLE.  Lines outside the log grammar
never reach the request table, so they are in no count or denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import logline, timebuckets
from linewise.operators import sessions as sess
from linewise.operators.materialize import materialize
from linewise.operators.topk import top_k, top_k_per_group

# Columns of the raw line table carried into the typed request table.
LINE_KEY = ("file_name", "line_no", "received_at")

ERROR_STATUS = 400


def valid_lines(lines: DataFrame) -> DataFrame:
    """Raw rows whose line follows the log grammar, unchanged."""
    return lines.where(logline.is_valid_line(F.col("value")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Raw rows whose line is outside the log grammar: the complement of
    ``valid_lines``."""
    return lines.where(~F.coalesce(logline.is_valid_line(F.col("value")), F.lit(False)))


def parse_requests(lines: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Typed requests, one per valid line: ``keep`` columns, then ip,
    date_time, method, resource, status (INT) and response_size (BIGINT)."""
    # The record goes through a one-row generator, so the line is rewritten
    # once: filters on parsed fields (validity, a well-formed request time)
    # stop above the generator instead of being pushed down with the whole
    # parse expression inlined once per reference.
    records = lines.select(
        *keep, F.explode(F.array(logline.parsed_record(F.col("value")))).alias("_rec")
    ).where(logline.record_is_valid(F.col("_rec")))
    return records.select(*keep, *logline.request_columns(F.col("_rec")))


def errors(requests: DataFrame, min_status: int = ERROR_STATUS) -> DataFrame:
    """Requests whose status is ``min_status`` or more."""
    return requests.where(F.col("status") >= F.lit(min_status))


def with_request_time(requests: DataFrame, name: str = "request_time") -> DataFrame:
    """Adds the request instant; rows whose time is not a well-formed log time
    get NULL."""
    return requests.withColumn(name, logline.request_time(F.col("date_time")))


def timed_requests(requests: DataFrame) -> DataFrame:
    """Requests with a well-formed request time only (``request_time``)."""
    return with_request_time(requests).where(F.col("request_time").isNotNull())


def _error_count():
    return F.count_if(logline.is_error(F.col("status")))


def _exact_bytes():
    """Exact sum of the sizes as a decimal, NULL without sizes.  Both halves of
    a size are summed as whole numbers, which is faster than a decimal sum and
    can't overflow."""
    size, half = F.col("response_size"), F.lit(1 << 32)
    high, low = F.sum(F.shiftright(size, 32)), F.sum(size.bitwiseAND(half - 1))
    return high.cast("decimal(20,0)") * half.cast("decimal(10,0)") + low.cast("decimal(20,0)")


def _bytes_sum():
    """Sum of the sizes as BIGINT; NULL without sizes or beyond BIGINT."""
    return _exact_bytes().try_cast("bigint")


def _bytes_total():
    """Like ``_bytes_sum``, with 0 when there are no sizes."""
    return F.coalesce(_exact_bytes(), F.lit(0)).try_cast("bigint")


def _pct(part, whole):
    return F.try_divide(part * F.lit(100.0), whole)


def summary(requests: DataFrame) -> DataFrame:
    """One row: requests, errors, error_pct, total_bytes, avg_bytes.

    A size of '-' counts as 0; a size beyond BIGINT is NULL and is skipped by
    the byte figures while its row still counts as a request.  With no
    requests, counts and total are 0 and the ratios NULL.
    """
    return requests.agg(
        F.count(F.lit(1)).alias("requests"),
        _error_count().alias("errors"),
        _bytes_total().alias("total_bytes"),
        F.avg("response_size").alias("avg_bytes"),
    ).select(
        "requests",
        "errors",
        _pct(F.col("errors"), F.col("requests")).alias("error_pct"),
        "total_bytes",
        "avg_bytes",
    )


def requests_by(requests: DataFrame, key: str) -> DataFrame:
    """Requests per distinct value of ``key`` (exact, case-sensitive)."""
    return requests.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))


def requests_by_method(requests: DataFrame) -> DataFrame:
    """Requests per method as written ('GET' and 'get' differ), by method."""
    return requests_by(requests, "method").orderBy("method")


def status_distribution(requests: DataFrame) -> DataFrame:
    """Requests per status with its percentage of all requests, by status.

    The denominator is a window over the grouped result, which holds at most
    1,000 rows (statuses have three digits), so it never sees raw data.
    """
    per_status = requests_by(requests, "status")
    total = F.sum("requests").over(_whole())
    return per_status.select(
        "status", "requests", _pct(F.col("requests"), total).alias("pct")
    ).orderBy("status")


def _whole() -> Window:
    return Window.partitionBy()


def top(requests: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The k values of ``key`` with most requests, ties by key ascending,
    ranked 1..k: ``rank, <key>, requests``."""
    counts = requests_by(requests, key)
    return top_k(counts, [F.desc("requests"), F.asc(key)], k)


REPORT_KEYS = ("ip", "resource", "status", "method")


def report_counts(requests: DataFrame) -> DataFrame:
    """Requests by each of ``REPORT_KEYS`` and in all, counted in one pass and stored."""
    return materialize(
        requests.groupingSets([[key] for key in REPORT_KEYS] + [[]], *REPORT_KEYS).agg(
            F.grouping_id(*REPORT_KEYS).alias("_set"),
            F.count(F.lit(1)).alias("requests"),
            _error_count().alias("errors"),
            _exact_bytes().alias("bytes"),
            F.count("response_size").alias("sizes"),
        )
    )


def counts_by(counts: DataFrame, key: str) -> DataFrame:
    """``key, requests`` from ``report_counts``: in ``grouping_id`` the bit of ``key`` alone is 0."""
    one = 1 << (len(REPORT_KEYS) - 1 - REPORT_KEYS.index(key))
    return counts.where(F.col("_set") == F.lit((1 << len(REPORT_KEYS)) - 1 - one)).select(key, "requests")


def whole_counts(counts: DataFrame) -> DataFrame:
    """One row from ``report_counts``: requests, errors, bytes and sizes in all, 0 without requests."""
    figures = ("requests", "errors", "bytes", "sizes")
    whole = counts.where(F.col("_set") == F.lit((1 << len(REPORT_KEYS)) - 1))
    return whole.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in figures))


def report(requests: DataFrame, k: int = 5) -> DataFrame:
    """The log report as one table ``section, item, rank, value, pct``.

    Sections: 'summary' (requests, errors, error_pct, total_bytes, avg_bytes),
    'top_ips' and 'top_resources' (k each, ranked), 'status' (count and
    percentage per status) and 'methods' (count per method).
    """
    counts = report_counts(requests)

    def section(name: str, rows: DataFrame, item, rank=None, pct=None) -> DataFrame:
        return rows.select(
            F.lit(name).alias("section"),
            item.cast("string").alias("item"),
            (F.lit(None) if rank is None else rank).cast("int").alias("rank"),
            F.col("requests").cast("double").alias("value"),
            (F.lit(None) if pct is None else pct).cast("double").alias("pct"),
        )

    def ranked(name: str, key: str) -> DataFrame:
        return section(name, top_k(counts_by(counts, key), [F.desc("requests"), F.asc(key)], k), F.col(key), F.col("rank"))

    whole = whole_counts(counts).select(*(F.col(name).cast("double").alias(name) for name in ("requests", "errors", "bytes", "sizes")))
    figures = {
        "requests": F.col("requests"),
        "errors": F.col("errors"),
        "error_pct": _pct(F.col("errors"), F.col("requests")),
        "total_bytes": F.col("bytes"),
        "avg_bytes": F.try_divide(F.col("bytes"), F.col("sizes")),
    }
    summary_rows = whole.select(
        F.inline(F.array(*(F.struct(F.lit(name).alias("item"), value.alias("requests")) for name, value in figures.items())))
    )
    share = _pct(F.col("requests"), F.sum("requests").over(_whole()))
    return (
        section("summary", summary_rows, F.col("item"))
        .unionByName(ranked("top_ips", "ip"))
        .unionByName(ranked("top_resources", "resource"))
        .unionByName(section("status", counts_by(counts, "status"), F.col("status"), pct=share))
        .unionByName(section("methods", counts_by(counts, "method"), F.col("method")))
    )


# --- time-based reports -----------------------------------------------------


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Per UTC hour with requests: requests, errors, total_bytes."""
    return (
        timed_requests(requests)
        .groupBy(timebuckets.utc_hour(F.col("request_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), _error_count().alias("errors"), _bytes_total().alias("total_bytes"))
    )


def error_rate_by_server_hour(requests: DataFrame) -> DataFrame:
    """Per web server and UTC hour: requests, errors, error_pct.

    ``requests`` must carry the ``server`` column of the raw lines.
    """
    return (
        timed_requests(requests)
        .groupBy("server", timebuckets.utc_hour(F.col("request_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), _error_count().alias("errors"))
        .withColumn("error_pct", _pct(F.col("errors"), F.col("requests")))
    )


def daily_unique_clients(requests: DataFrame) -> DataFrame:
    """Per UTC day: exact number of distinct client addresses, and requests.

    Counts are first taken per (day, ip), so a very busy client is reduced
    map-side before the distinct count is formed.
    """
    per_client = (
        timed_requests(requests)
        .groupBy(timebuckets.utc_day(F.col("request_time")).alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("day").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("n").cast("bigint").alias("requests")
    )


def top_ips_per_day(requests: DataFrame, k: int = 3) -> DataFrame:
    """For every UTC day, the k busiest client addresses, ranked 1..k."""
    counts = (
        timed_requests(requests)
        .groupBy(timebuckets.utc_day(F.col("request_time")).alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("ip")], k).select(
        "day", "rank", "ip", "requests"
    )


def burst_clients(requests: DataFrame, limit: int = 30) -> DataFrame:
    """Client addresses with at least ``limit`` requests in one UTC minute."""
    return (
        timed_requests(requests)
        .groupBy("ip", timebuckets.utc_minute(F.col("request_time")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"), _error_count().alias("errors"))
        .where(F.col("requests") >= F.lit(limit))
    )


def client_profile(requests: DataFrame) -> DataFrame:
    """Per client address: requests, errors, bytes, distinct resources and the
    first and last well-formed request time.

    Rows are first reduced to one per (ip, resource), so the distinct count
    of a client with millions of requests is formed from small partials.
    """
    per_resource = (
        with_request_time(requests)
        .groupBy("ip", "resource")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _error_count().alias("errors"),
            _bytes_sum().alias("bytes"),
            F.min("request_time").alias("first_seen"),
            F.max("request_time").alias("last_seen"),
        )
    )
    return per_resource.groupBy("ip").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes"),
        F.count(F.lit(1)).alias("distinct_resources"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


# --- resource and method reports -----------------------------------------------


def errors_by_resource(requests: DataFrame) -> DataFrame:
    """Resources with at least one error: requests, errors, server_errors
    (status 500 or more) and error_pct."""
    return (
        requests.groupBy("resource")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _error_count().alias("errors"),
            F.count_if(F.col("status") >= F.lit(500)).alias("server_errors"),
        )
        .where(F.col("errors") > F.lit(0))
        .select("resource", "requests", "errors", "server_errors", _pct(F.col("errors"), F.col("requests")).alias("error_pct"))
    )


def top_resources_by_bytes(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k resources that served the most bytes, ranked."""
    per_resource = requests.groupBy("resource").agg(
        _bytes_total().alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )
    return top_k(per_resource, [F.desc("total_bytes"), F.asc("resource")], k)


def resource_path_rollup(requests: DataFrame) -> DataFrame:
    """Per top-level site section: requests, errors and bytes."""
    return requests.groupBy(logline.site_section(F.col("resource")).alias("section")).agg(
        F.count(F.lit(1)).alias("requests"), _error_count().alias("errors"), _bytes_total().alias("total_bytes")
    )


def method_status_matrix(requests: DataFrame) -> DataFrame:
    """Requests per (method, status class such as '2xx')."""
    return requests.groupBy(
        "method", logline.status_class(F.col("status")).alias("status_class")
    ).agg(F.count(F.lit(1)).alias("requests"))


# --- sessions and navigation ---------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60
SESSION_BUCKET_SECONDS = 10 * 60


def _session_order() -> tuple:
    """Tie-breakers after the request time: rows are ordered by file, line and
    resource when clients send several requests in the same second."""
    return (F.col("file_name"), F.col("line_no"), F.col("resource"))


def _local_sessions(requests: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    return sess.local_sessions(
        timed_requests(requests), "ip", "request_time", gap_seconds, bucket_seconds, _session_order()
    )


def client_sessions(
    requests: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = SESSION_BUCKET_SECONDS,
) -> DataFrame:
    """Per client session (split where a client is silent for more than the
    gap): ip, session_start, session_end, requests, errors,
    distinct_resources.

    Requests are reduced once to one row per (client, bucket, resource); that
    table is materialised and feeds both the session figures and the distinct
    resource counts, so the log is scanned and parsed only once.
    """
    return sessions_of_parts(materialize(session_parts(requests, bucket_seconds)), gap_seconds, bucket_seconds)


def session_parts(requests: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """First and last time, requests and errors per client, time bucket and
    resource.  The parts of separate sets of requests can simply be put together."""
    events = timed_requests(requests).withColumn("_bucket", sess.bucket_of("request_time", bucket_seconds))
    return events.groupBy("ip", "_bucket", "resource").agg(
        F.min("request_time").alias("start"),
        F.max("request_time").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        _error_count().alias("errors"),
    )


def sessions_of_parts(
    per_resource: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = SESSION_BUCKET_SECONDS,
) -> DataFrame:
    """Client sessions from stored ``session_parts`` made with the same bucket length."""
    if bucket_seconds > gap_seconds:
        raise ValueError("a bucket must not be longer than the gap")
    # No silence within such a bucket is long enough to split a session.
    local_key = ["ip", "_bucket"]
    local = per_resource.groupBy(*local_key).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    )
    mapped = sess.stitch(local, "ip", gap_seconds)
    per_session = mapped.groupBy("ip", "session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
    )
    resources = (
        per_resource.select(*local_key, "resource")
        .join(mapped.select(*local_key, "session_start"), local_key)
        .select("ip", "session_start", "resource")
        .distinct()
        .groupBy("ip", "session_start")
        .agg(F.count(F.lit(1)).alias("distinct_resources"))
    )
    return per_session.join(resources, ["ip", "session_start"]).select(
        "ip", "session_start", "session_end", "requests", "errors", "distinct_resources"
    )


def next_resource_pairs(
    requests: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = SESSION_BUCKET_SECONDS,
) -> DataFrame:
    """Steps between consecutive requests of a client session, as counts per
    (from_path, to_path); paths are resources without their query string.
    ``requests`` needs file_name and line_no.

    One grouped pass over the requests yields both the steps inside each
    local session (kind 0) and a summary of every local session -- start,
    end, first and last path -- (kind 1); the summaries are stitched to add
    the steps that cross bucket boundaries.
    """
    events = _local_sessions(requests, gap_seconds, bucket_seconds).withColumn(
        "path", logline.resource_path(F.col("resource"))
    )
    order = (F.col("request_time"), *_session_order())
    w = Window.partitionBy("ip", "_bucket").orderBy(*order)
    rows = events.select(
        "ip",
        "_bucket",
        "_local",
        "request_time",
        "path",
        F.struct(*order).alias("_pos"),
        F.lead("path").over(w).alias("_next_path"),
        F.lead("_local").over(w).alias("_next_local"),
        F.lag("_local").over(w).alias("_prev_local"),
    )
    step = F.struct(
        F.lit(0).alias("kind"),
        F.col("path").alias("a"),
        F.col("_next_path").alias("b"),
        F.lit(None).cast("bigint").alias("bucket"),
        F.lit(None).cast("bigint").alias("local"),
    )
    summary = F.struct(
        F.lit(1).alias("kind"),
        F.col("ip").alias("a"),
        F.lit(None).cast("string").alias("b"),
        F.col("_bucket").cast("bigint").alias("bucket"),
        F.col("_local").cast("bigint").alias("local"),
    )
    goes_on = F.coalesce(F.col("_next_local") == F.col("_local"), F.lit(False))
    went_on = F.coalesce(F.col("_prev_local") == F.col("_local"), F.lit(False))
    # The first and last request of a local session say all about its ends.
    keys = F.array_compact(F.array(F.when(goes_on, step), F.when(~(goes_on & went_on), summary)))
    reduced = materialize(
        rows.select(F.explode(keys).alias("k"), "request_time", "path", "_pos")
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("request_time").alias("start"),
            F.max("request_time").alias("end"),
            F.min_by("path", "_pos").alias("first_path"),
            F.max_by("path", "_pos").alias("last_path"),
        )
    )
    inside = reduced.where(F.col("k.kind") == F.lit(0)).select(
        F.col("k.a").alias("from_path"), F.col("k.b").alias("to_path"), F.col("n").alias("steps")
    )
    local = reduced.where(F.col("k.kind") == F.lit(1)).select(
        F.col("k.a").alias("ip"),
        F.col("k.bucket").alias("_bucket"),
        F.col("k.local").alias("_local"),
        "start",
        "end",
        "first_path",
        "last_path",
    )
    across = (
        sess.stitch(local, "ip", gap_seconds, carry=["last_path"])
        .where(F.col("_joins_previous"))
        .select(
            F.col("_prev_last_path").alias("from_path"),
            F.col("first_path").alias("to_path"),
            F.lit(1).cast("bigint").alias("steps"),
        )
    )
    return (
        inside.unionByName(across)
        .groupBy("from_path", "to_path")
        .agg(F.sum("steps").cast("bigint").alias("steps"))
    )


# --- traffic anomalies --------------------------------------------------------


def traffic_anomaly_minutes(requests: DataFrame, window_minutes: int = 60, sigmas: int = 3) -> DataFrame:
    """UTC minutes whose request count exceeds the mean plus ``sigmas``
    population standard deviations of the ``window_minutes`` minutes before
    it (minutes without requests count as 0; only minutes with a full window
    inside the observed span are tested).

    Every minute's count is sent forward to the minutes whose window holds
    it, so baselines are plain grouped sums -- no ordered window over the
    whole time line.  The test itself is exact: with n minutes, window sum s
    and sum of squares ss, ``r > s/n + k*sqrt(n*ss - s*s)/n`` is decided as
    ``n*r - s > 0 and (n*r - s)^2 > k^2 * (n*ss - s*s)`` in integers, so a
    count sitting exactly on the threshold is never flagged by rounding.
    """
    per_minute = materialize(
        timed_requests(requests)
        .groupBy(timebuckets.utc_minute(F.col("request_time")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    first_minute = per_minute.agg(F.min("minute").alias("_first"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(window_minutes))).alias("_k")
    sent = per_minute.select("minute", "requests", ahead).select(
        F.timestamp_seconds(F.unix_seconds("minute") + F.col("_k") * F.lit(60)).alias("minute"),
        F.col("requests").cast("decimal(38,0)").alias("_c"),
    )
    sums = sent.groupBy("minute").agg(
        F.sum("_c").alias("_s"), F.sum(F.col("_c") * F.col("_c")).alias("_ss")
    )
    n = F.lit(window_minutes).cast("decimal(38,0)")
    s = F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")
    ss = F.coalesce(F.col("_ss"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")
    spread = (n * ss - s * s).cast("decimal(38,0)")
    excess = (n * F.col("requests").cast("decimal(38,0)") - s).cast("decimal(38,0)")
    eligible = (
        per_minute.join(sums, "minute", "left")
        # one-row table: a bounded broadcast
        .crossJoin(F.broadcast(first_minute))
        .where(F.unix_seconds("minute") - F.lit(window_minutes * 60) >= F.unix_seconds("_first"))
    )
    flagged = eligible.where(
        (excess > F.lit(0))
        & ((excess * excess).cast("decimal(38,0)") > (spread * F.lit(sigmas * sigmas)).cast("decimal(38,0)"))
    )
    return flagged.select(
        "minute",
        "requests",
        (s.cast("double") / F.lit(float(window_minutes))).alias("baseline_mean"),
        F.sqrt(spread.cast("double") / F.lit(float(window_minutes * window_minutes))).alias("baseline_sd"),
    )


# --- approximate figures ------------------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of the distinct client addresses."""
    return (
        timed_requests(requests)
        .groupBy(timebuckets.utc_day(F.col("request_time")).alias("day"))
        .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("clients_estimate"))
    )


def approx_response_size_quantiles(
    requests: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the non-NULL response sizes, one row per
    quantile; rank error at most n / ``accuracy``.  No rows without sizes."""
    sizes = F.percentile_approx("response_size", list(quantiles), accuracy)
    per = requests.agg(sizes.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("size"))
    return per.where(F.col("_q").isNotNull()).select(F.inline(pairs))


def approx_top_resources(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter resources (at least ``min_share`` of requests) with an
    estimated count, from a frequent-items sketch.

    The sketch tracks so many items that a count is off by well below a
    twentieth of the share asked for."""
    most, tracked = int(2 / min_share), int(200 / min_share)
    found = requests.agg(
        F.expr(f"approx_top_k(resource, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    items = found.select("_n", F.explode("_top").alias("_top"))
    return items.where(F.col("_top.count") >= F.col("_n") * F.lit(0.95 * min_share)).select(
        F.col("_top.item").alias("resource"), F.col("_top.count").alias("requests_estimate")
    )


# --- lateness ------------------------------------------------------------------------


def late_arrivals(
    requests: DataFrame, watermark_seconds: int = 600, bucket_seconds: int = 10
) -> DataFrame:
    """Per server and UTC day of the request time: rows, late_rows and
    max_delay_seconds.  A row is late when its request time is more than the
    watermark delay before the latest request time among rows received
    strictly earlier.  ``requests`` needs server and received_at.

    The running maximum over arrival order is computed in levels: the
    maximum of every earlier arrival bucket and the maximum of earlier rows
    within the row's own bucket.  That of the buckets is taken in the same way
    from days of arrival, so no task sees the whole time line.
    """
    micros = F.lit(1_000_000)
    timed = (
        timed_requests(requests)
        .withColumn("_at", F.unix_micros("received_at"))
        .withColumn("_ev", F.unix_micros("request_time"))
        .withColumn("_b", F.floor(F.col("_at") / F.lit(bucket_seconds * 1_000_000)))
    )
    timed = materialize(timed.select("server", "request_time", "_at", "_ev", "_b"), "arrivals")
    day = F.floor(F.col("_b") * bucket_seconds / 86400).alias("_day")
    buckets = timed.groupBy("_b", day).agg(F.max("_ev").alias("_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = buckets.groupBy("_day").agg(F.max("_max").alias("_max")).select("_day", F.max("_max").over(earlier_days).alias("_days_max"))
    earlier_buckets = Window.partitionBy("_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = buckets.withColumn("_same_day_max", F.max("_max").over(earlier_buckets)).join(days, "_day")
    prior = prior.select("_b", F.greatest("_same_day_max", "_days_max").alias("_prior_max"))
    earlier_rows = Window.partitionBy("_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = timed.withColumn("_inner_max", F.max("_ev").over(earlier_rows)).join(prior, "_b")
    latest_before = F.greatest("_inner_max", "_prior_max")
    late = latest_before.isNotNull() & (F.col("_ev") < latest_before - F.lit(watermark_seconds) * micros)
    return rows.groupBy("server", timebuckets.utc_day(F.col("request_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.floor((F.col("_at") - F.col("_ev")) / micros)).cast("bigint").alias("max_delay_seconds"),
    )


# --- link analysis, clustering and bot scoring -----------------------------------------


def referrer_edges(lines: DataFrame) -> DataFrame:
    """Navigation edges ``src, dst, weight`` from the valid raw lines: from
    the path of an http(s) referrer to the requested path, one per row."""
    valid = valid_lines(lines).select(
        logline.referrer(F.col("value")).alias("_ref"),
        logline.resource_path(F.get(logline.parsed_record(F.col("value")), 2)).alias("dst"),
    )
    return valid.where(logline.is_web_referrer(F.col("_ref"))).select(
        logline.referrer_path(F.col("_ref")).alias("src"), "dst", F.lit(1).alias("weight")
    )


def referrer_link_rank(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of site paths over the referrer navigation graph."""
    from linewise.operators.pagerank import pagerank

    return pagerank(referrer_edges(lines), damping)


def client_features(lines: DataFrame) -> DataFrame:
    """Per client address, behaviour figures from its valid requests:
    requests, error_share, total_bytes, distinct_resources, active_hours
    (distinct UTC hours of day), bot_agent_share, no_referrer_share and
    peak_per_minute.  The log is read once and reduced to (ip, minute,
    resource), so a very busy client is reduced inside each task."""
    valid = valid_lines(lines).select(
        logline.parsed_record(F.col("value")).alias("_rec"),
        logline.user_agent(F.col("value")).alias("_agent"),
        logline.referrer(F.col("value")).alias("_ref"),
    )
    rows = valid.select(
        *logline.request_columns(F.col("_rec")),
        F.lower(F.col("_agent")).rlike(BOT_AGENT_PATTERN).alias("_bot"),
        (~logline.is_web_referrer(F.col("_ref"))).alias("_noref"),
    ).withColumn("request_time", logline.request_time(F.col("date_time")))
    visited = materialize(
        rows.groupBy("ip", timebuckets.utc_minute(F.col("request_time")).alias("_minute"), "resource").agg(
            F.count(F.lit(1)).alias("n"),
            _error_count().alias("e"),
            _bytes_sum().alias("b"),
            F.count_if("_bot").alias("bot"),
            F.count_if("_noref").alias("noref"),
        ),
        "client-pages",
    )
    per_minute = visited.groupBy("ip", "_minute").agg(*(F.sum(name).alias(name) for name in ("n", "e", "b", "bot", "noref")))
    per_client = per_minute.groupBy("ip").agg(
        F.sum("n").alias("requests"),
        F.sum("e").alias("errors"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("total_bytes"),
        F.sum("bot").alias("bot"),
        F.sum("noref").alias("noref"),
        F.max(F.when(F.col("_minute").isNotNull(), F.col("n"))).alias("peak_per_minute"),
        F.count_distinct(F.floor(F.unix_seconds("_minute") / F.lit(3600)) % F.lit(24)).alias("active_hours"),
    )
    resources = visited.select("ip", "resource").distinct().groupBy("ip").agg(
        F.count(F.lit(1)).alias("distinct_resources")
    )
    return per_client.join(resources, "ip").select(
        "ip",
        F.col("requests").cast("bigint").alias("requests"),
        (F.col("errors") / F.col("requests")).alias("error_share"),
        F.col("total_bytes").try_cast("bigint").alias("total_bytes"),
        F.col("distinct_resources").cast("bigint").alias("distinct_resources"),
        F.col("active_hours").cast("bigint").alias("active_hours"),
        (F.col("bot") / F.col("requests")).alias("bot_agent_share"),
        (F.col("noref") / F.col("requests")).alias("no_referrer_share"),
        F.coalesce(F.col("peak_per_minute"), F.lit(0)).cast("bigint").alias("peak_per_minute"),
    )


# Lower-cased user-agent fragments of automated clients.
BOT_AGENT_PATTERN = (
    "bot|crawl|spider|slurp|curl|wget|python-requests|httpclient|go-http-client|java/|"
    "headless|probe|monitor|uptime|scanner|scrapy"
)


def client_clusters(lines: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Clients grouped into ``k`` behaviour clusters by k-means (Spark MLlib)
    over standardised, log-scaled request features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Read three times: for scaling, fitting and the result.
    features = materialize(client_features(lines), "client-features")
    scaled_inputs = features.select(
        "*",
        F.log1p("requests").alias("_f_volume"),
        F.col("error_share").alias("_f_errors"),
        # null: more bytes than BIGINT holds
        F.log1p(F.coalesce("total_bytes", F.lit((1 << 63) - 1))).alias("_f_bytes"),
        F.log1p("distinct_resources").alias("_f_resources"),
        (F.col("active_hours") / F.lit(24.0)).alias("_f_hours"),
    )
    columns = ["_f_volume", "_f_errors", "_f_bytes", "_f_resources", "_f_hours"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    ).fit(scaled_inputs)
    return model.transform(scaled_inputs).select(
        "ip",
        F.col("cluster").cast("int").alias("cluster"),
        "requests",
        "error_share",
        "total_bytes",
        "distinct_resources",
        "active_hours",
    )


def bot_client_scores(lines: DataFrame) -> DataFrame:
    """Per client address, a score in (0, 1) of how likely it is automated.

    The score is a logistic combination of: a bot-like user agent, requests
    without a web referrer, a high peak rate per minute, few distinct
    resources for many requests, activity around the clock and a high error
    share.  Weights are fixed and documented here rather than learned; the
    inputs are returned with the score so the ranking can be audited.
    """
    f = client_features(lines)
    diversity = F.col("distinct_resources") / F.col("requests")
    logit = (
        F.lit(-4.0)
        + F.lit(4.0) * F.col("bot_agent_share")
        + F.lit(1.5) * F.col("no_referrer_share")
        + F.lit(0.8) * F.log1p(F.col("peak_per_minute"))
        + F.lit(1.5) * (F.lit(1.0) - diversity) * F.col("requests") / (F.col("requests") + F.lit(100.0))
        + F.lit(1.0) * (F.col("active_hours") / F.lit(24.0))
        + F.lit(1.0) * F.col("error_share")
    )
    return f.select(
        "ip",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("score"),
        "requests",
        "bot_agent_share",
        "no_referrer_share",
        "peak_per_minute",
        "distinct_resources",
        "active_hours",
        "error_share",
    )


# --- traffic sources --------------------------------------------------------------

# User-agent families, tested in this order on the lower-cased agent:
# monitoring probes, crawlers, command-line and library clients, browsers.
AGENT_FAMILIES = (
    ("monitoring", "probe|monitor|uptime"),
    ("crawler", "bot|crawl|spider|slurp"),
    ("cli", "curl|wget|python-requests|httpclient|go-http-client|java/"),
    ("browser", "mozilla"),
)


def _with_tail(lines: DataFrame) -> DataFrame:
    valid = lines.select(
        F.explode(F.array(logline.parsed_record(F.col("value")))).alias("_rec"),
        logline.referrer(F.col("value")).alias("referrer"),
        logline.user_agent(F.col("value")).alias("agent"),
    ).where(logline.record_is_valid(F.col("_rec")))
    return valid.select(*logline.request_columns(F.col("_rec")), "referrer", "agent")


def referrer_hosts(lines: DataFrame) -> DataFrame:
    """Per host of an http(s) referrer: requests and distinct clients.

    Requests are reduced per (host, ip) first, so the distinct count of a
    busy host is formed from one row per client.
    """
    host = F.lower(F.regexp_extract("referrer", "\\Ahttps?://([^/?#]*)", 1))
    per_client = (
        _with_tail(lines)
        .where(logline.is_web_referrer(F.col("referrer")))
        .groupBy(host.alias("host"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("host").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


def agent_family(agent: Column) -> Column:
    lowered = F.lower(agent)
    family = F.when((agent == F.lit("")) | (agent == F.lit("-")), F.lit("none"))
    for name, pattern in AGENT_FAMILIES:
        family = family.when(lowered.rlike(pattern), F.lit(name))
    return family.otherwise(F.lit("other"))


def agent_families(lines: DataFrame) -> DataFrame:
    """Per user-agent family: requests, errors, bytes and distinct clients."""
    per_client = (
        _with_tail(lines)
        .groupBy(agent_family(F.col("agent")).alias("family"), "ip")
        .agg(F.count(F.lit(1)).alias("n"), _error_count().alias("e"), _bytes_sum().alias("b"))
    )
    return per_client.groupBy("family").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("e").cast("bigint").alias("errors"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).alias("clients"),
    )


def server_daily_traffic(requests: DataFrame) -> DataFrame:
    """Per web server and UTC day: requests, errors, bytes and distinct
    clients.  ``requests`` needs the ``server`` column.  Rows are reduced per
    (server, day, ip) first, so a busy client never reaches one task whole."""
    per_client = (
        timed_requests(requests)
        .groupBy("server", timebuckets.utc_day(F.col("request_time")).alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("n"), _error_count().alias("e"), _bytes_sum().alias("b"))
    )
    return per_client.groupBy("server", "day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("e").cast("bigint").alias("errors"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).alias("clients"),
    )
