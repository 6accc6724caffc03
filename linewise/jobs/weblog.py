"""Runnable access-log queries and jobs over a folder of raw tables.

Every query takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``access_lines.parquet``, and returns a lazy DataFrame.  Jobs that must leave
a table behind take explicit input and output locations; their query form
writes below the session's shared folder and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.dedup import first_per_key
from linewise.operators.materialize import materialize
from linewise.plans import alerts, credit, latency, logtext, networks, outages, patterns, reach, search, slowdowns, visits, weblog
from linewise.sources import sinks, storage, tables, textfiles


def _requests(spark: SparkSession, tables_dir: str, keep=weblog.LINE_KEY) -> DataFrame:
    return weblog.parse_requests(tables.access_lines(spark, tables_dir), keep)


# --- ingestion -----------------------------------------------------------------


def ingest_access_log(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Parse the raw access-log table at ``input_path`` into the typed request
    table at ``output_path`` (Parquet)."""
    lines = tables.read_path(spark, input_path, "access_lines")
    sinks.write_table(weblog.parse_requests(lines), output_path)


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table: one row per line that fits the log grammar."""
    out = storage.fresh_path(spark, "requests")
    ingest_access_log(spark, tables.table_path(tables_dir, "access_lines"), out)
    return spark.read.parquet(out)


def quarantine_access_log(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the raw lines outside the log grammar to ``output_path``."""
    lines = tables.read_path(spark, input_path, "access_lines")
    sinks.write_table(
        weblog.rejected_lines(lines).select("server", "file_name", "line_no", "received_at", "value"),
        output_path,
    )


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of lines outside the log grammar, byte for byte."""
    out = storage.fresh_path(spark, "access-rejects")
    quarantine_access_log(spark, tables.table_path(tables_dir, "access_lines"), out)
    return spark.read.parquet(out)


def log_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose line fits the log grammar."""
    return weblog.valid_lines(tables.access_lines(spark, tables_dir)).select(
        "server", "file_name", "line_no", "received_at", "value"
    )


def log_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests with status 400 or more."""
    return weblog.errors(_requests(spark, tables_dir))


def dedup_access_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the earliest received, ties going to
    the smallest line text, then the smallest server name."""
    return first_per_key(
        lines.select("server", "file_name", "line_no", "received_at", "value"),
        ["file_name", "line_no"],
        [F.asc("received_at"), F.asc("value"), F.asc("server")],
    )


def access_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated raw lines, written as a table and read back."""
    out = storage.fresh_path(spark, "access-dedup")
    sinks.write_table(dedup_access_lines(tables.access_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def file_quality(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct line numbers, repeats, rows outside the
    grammar, largest line number and first and last arrival."""
    from linewise.functions import logline

    per_line = lines.groupBy("file_name", "line_no").agg(
        F.min("server").alias("server"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~logline.is_valid_line(F.col("value"))).alias("invalid_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_line.groupBy("file_name").agg(
        F.min("server").alias("server"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum("invalid_rows").cast("bigint").alias("invalid_rows"),
        F.max("line_no").alias("max_line_no"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def access_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report per log file, written as a table and read back."""
    out = storage.fresh_path(spark, "access-file-quality")
    sinks.write_table(file_quality(tables.access_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def scan_access_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests from a folder of raw access-log text files; ``path`` is
    each file's name relative to ``folder``."""
    lines = textfiles.read_lines_with_path(spark, folder)
    return weblog.parse_requests(lines, ("path",))


# --- the log report ----------------------------------------------------------------


def run_log_report(spark: SparkSession, input_path: str, output_path: str, k: int = 5) -> None:
    """The whole log-analysis job: parse the raw table at ``input_path`` once and
    write the report to ``output_path``."""
    lines = tables.read_path(spark, input_path, "access_lines")
    parsed = weblog.parse_requests(lines, ()).select("ip", "method", "resource", "status", "response_size")
    sinks.write_table(weblog.report(parsed, k), output_path)


def access_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log report (section, item, rank, value, pct), written and read back."""
    out = storage.fresh_path(spark, "log-report")
    run_log_report(spark, tables.table_path(tables_dir, "access_lines"), out)
    return spark.read.parquet(out)


def run_text_report(spark: SparkSession, folder: str, output_path: str, k: int = 5) -> DataFrame:
    """The log-analysis job on plain files: read every log file below ``folder``,
    write the report to ``output_path`` as text, and return its numbered lines."""
    requests = weblog.parse_requests(textfiles.read_lines(spark, folder), ())
    lines = materialize(logtext.report_lines(requests, k), "report-lines")
    textfiles.write_lines(lines.orderBy("line_no"), output_path)
    return lines


# --- single figures -----------------------------------------------------------


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: requests, errors, error percentage, total and mean bytes."""
    return weblog.summary(_requests(spark, tables_dir, ()))


def request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of valid requests."""
    return log_summary(spark, tables_dir).select("requests")


def error_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of requests with status 400 or more."""
    return log_summary(spark, tables_dir).select("errors")


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: errors as a percentage of valid requests (NULL without requests)."""
    return log_summary(spark, tables_dir).select("error_pct")


def response_bytes_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total bytes over valid requests (0 without sizes)."""
    return log_summary(spark, tables_dir).select("total_bytes")


def response_bytes_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean bytes over valid requests with a size."""
    return log_summary(spark, tables_dir).select("avg_bytes")


# --- breakdowns --------------------------------------------------------------------


def requests_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per exact client address."""
    return weblog.requests_by(_requests(spark, tables_dir, ()), "ip")


def requests_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per exact resource, query string included."""
    return weblog.requests_by(_requests(spark, tables_dir, ()), "resource")


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method as written, ordered by method."""
    return weblog.requests_by_method(_requests(spark, tables_dir, ()))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and percentage per status, ordered by status."""
    return weblog.status_distribution(_requests(spark, tables_dir, ()))


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest client addresses, ranked, ties by address."""
    return weblog.top(_requests(spark, tables_dir, ()), "ip", 5)


def top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most requested resources, ranked, ties by resource."""
    return weblog.top(_requests(spark, tables_dir, ()), "resource", 5)


def requests_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and bytes per UTC hour."""
    return weblog.requests_per_hour(_requests(spark, tables_dir, ()))


def error_rate_by_server_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error percentage per server and UTC hour."""
    return weblog.error_rate_by_server_hour(_requests(spark, tables_dir, ("server",)))


def errors_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources with errors: requests, errors, server errors, error percentage."""
    return weblog.errors_by_resource(_requests(spark, tables_dir, ()))


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, errors, bytes, distinct resources, first and last request."""
    return weblog.client_profile(_requests(spark, tables_dir, ()))


def top_resources_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten resources serving the most bytes, ranked."""
    return weblog.top_resources_by_bytes(_requests(spark, tables_dir, ()), 10)


def top_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest clients of every UTC day, ranked."""
    return weblog.top_ips_per_day(_requests(spark, tables_dir, ()), 3)


def resource_path_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and bytes per top-level site section."""
    return weblog.resource_path_rollup(_requests(spark, tables_dir, ()))


def method_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method and status class."""
    return weblog.method_status_matrix(_requests(spark, tables_dir, ()))


def daily_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clients and requests per UTC day."""
    return weblog.daily_unique_clients(_requests(spark, tables_dir, ()))


def burst_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with at least 30 requests in one UTC minute."""
    return weblog.burst_clients(_requests(spark, tables_dir, ()), 30)


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client sessions split by more than 30 minutes of silence."""
    return weblog.client_sessions(_requests(spark, tables_dir, ("file_name", "line_no")))


def next_resource_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps from one path to the next within client sessions."""
    return weblog.next_resource_pairs(_requests(spark, tables_dir, ("file_name", "line_no")))


def traffic_anomaly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes above the mean plus three standard deviations of the hour before."""
    return weblog.traffic_anomaly_minutes(_requests(spark, tables_dir, ()))


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct clients per UTC day."""
    return weblog.approx_distinct_clients_daily(_requests(spark, tables_dir, ()))


def approx_response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response sizes."""
    return weblog.approx_response_size_quantiles(_requests(spark, tables_dir, ()))


def approx_top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources with at least 1% of requests and their estimated counts."""
    return weblog.approx_top_resources(_requests(spark, tables_dir, ()))


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of valid rows against a 10-minute watermark, per server and day."""
    return weblog.late_arrivals(_requests(spark, tables_dir, ("server", "received_at")))


def referrer_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of site paths over referrer links."""
    return weblog.referrer_link_rank(tables.access_lines(spark, tables_dir))


def client_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients grouped into behaviour clusters by k-means."""
    return weblog.client_clusters(tables.access_lines(spark, tables_dir))


def bot_client_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, a 0-1 score of being automated, with its inputs."""
    return weblog.bot_client_scores(tables.access_lines(spark, tables_dir))


def referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per external referrer host."""
    return weblog.referrer_hosts(tables.access_lines(spark, tables_dir))


def agent_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, bytes and clients per user-agent family."""
    return weblog.agent_families(tables.access_lines(spark, tables_dir))


def server_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, bytes and clients per server and UTC day."""
    return weblog.server_daily_traffic(_requests(spark, tables_dir, ("server",)))


# --- troubles, visits and serving times --------------------------------------------


def server_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: runs of minutes in which most of a server's requests fail."""
    return alerts.server_error_bursts(_requests(spark, tables_dir, ("server",)))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that lead to missing pages, with the page that holds them."""
    return alerts.broken_links(tables.access_lines(spark, tables_dir))


def guessed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins after many refused ones from the same client."""
    return alerts.guessed_logins(_requests(spark, tables_dir, ()))


def referrer_checkout_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each referring page's share of the checkouts, over whole visits."""
    return credit.referrer_checkout_credit(tables.access_lines(spark, tables_dir))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that see a product, then the cart, then the checkout."""
    return visits.checkout_funnel(_requests(spark, tables_dir, ()))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five product pages most strongly tied to each by common visits."""
    return visits.related_products(_requests(spark, tables_dir, ()))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients by first week, and how many are active in each later week."""
    return visits.client_retention(_requests(spark, tables_dir, ()))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving times per server and hour: median, 95th and 99th percentile, maximum."""
    return latency.latency_percentiles(tables.timed_lines(spark, tables_dir))


def slow_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths with requests that take more than a second."""
    return latency.slow_resources(tables.timed_lines(spark, tables_dir))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each server had in progress at once, hour by hour."""
    return latency.peak_concurrency(dedup_access_lines(tables.timed_lines(spark, tables_dir)))


def outage_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outage, the visits it hit and how many of them ended before it was over."""
    return outages.outage_visits(_requests(spark, tables_dir, ("server",)))


def store_daily_clients(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Add a summary of the clients of each day in the log at ``input_path`` to those at
    ``output_path``.  A day may be added in parts, and the same log twice."""
    requests = weblog.parse_requests(tables.read_path(spark, input_path, "access_lines"), ())
    reach.daily_clients(requests).write.mode("append").parquet(output_path)


def clients_last_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients in the 28 days up to each day, from stored daily summaries."""
    stored = storage.fresh_path(spark, "daily-clients")
    store_daily_clients(spark, tables.table_path(tables_dir, "access_lines"), stored)
    return reach.clients_up_to(spark.read.parquet(stored), days=28)


def heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks with at least one percent of the requests, smaller heavy ones within them aside."""
    return networks.heavy_networks(_requests(spark, tables_dir, ()))


def reject_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines outside the log grammar, summed up as a few patterns."""
    return patterns.line_patterns(weblog.rejected_lines(tables.access_lines(spark, tables_dir)))


def server_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours from which a server was slower than before."""
    return slowdowns.server_slowdowns(latency_percentiles(spark, tables_dir))


def site_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each phrase that visitors searched for."""
    return search.search_results(_requests(spark, tables_dir, ()), tables.text_lines(spark, tables_dir))
