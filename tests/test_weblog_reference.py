"""Access-log queries against their reference SQL, on a generated table set
and on the set with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from linewise.jobs import weblog, weblog_sql
from support import assert_same

CASES = [
    (weblog.request_count, weblog_sql.REQUEST_COUNT, False),
    (weblog.error_count, weblog_sql.ERROR_COUNT, False),
    (weblog.error_rate, weblog_sql.ERROR_RATE, False),
    (weblog.response_bytes_total, weblog_sql.RESPONSE_BYTES_TOTAL, False),
    (weblog.response_bytes_avg, weblog_sql.RESPONSE_BYTES_AVG, False),
    (weblog.log_summary, weblog_sql.LOG_SUMMARY, False),
    (weblog.requests_by_ip, weblog_sql.REQUESTS_BY_IP, False),
    (weblog.requests_by_resource, weblog_sql.REQUESTS_BY_RESOURCE, False),
    (weblog.requests_by_method, weblog_sql.REQUESTS_BY_METHOD, True),
    (weblog.status_distribution, weblog_sql.STATUS_DISTRIBUTION, True),
    (weblog.top_ips, weblog_sql.TOP_IPS, True),
    (weblog.top_resources, weblog_sql.TOP_RESOURCES, True),
    (weblog.access_log_ingest, weblog_sql.ACCESS_LOG_INGEST, False),
    (weblog.log_errors, weblog_sql.LOG_ERRORS, False),
    (weblog.log_valid_lines, weblog_sql.LOG_VALID_LINES, False),
    (weblog.access_log_rejects, weblog_sql.ACCESS_LOG_REJECTS, False),
    (weblog.access_lines_dedup, weblog_sql.ACCESS_LINES_DEDUP, False),
    (weblog.access_file_quality, weblog_sql.ACCESS_FILE_QUALITY, False),
    (weblog.requests_per_hour, weblog_sql.REQUESTS_PER_HOUR, False),
    (weblog.error_rate_by_server_hour, weblog_sql.ERROR_RATE_BY_SERVER_HOUR, False),
    (weblog.errors_by_resource, weblog_sql.ERRORS_BY_RESOURCE, False),
    (weblog.client_profile, weblog_sql.CLIENT_PROFILE, False),
    (weblog.top_resources_by_bytes, weblog_sql.TOP_RESOURCES_BY_BYTES, True),
    (weblog.top_ips_per_day, weblog_sql.TOP_IPS_PER_DAY, False),
    (weblog.resource_path_rollup, weblog_sql.RESOURCE_PATH_ROLLUP, False),
    (weblog.method_status_matrix, weblog_sql.METHOD_STATUS_MATRIX, False),
    (weblog.daily_unique_clients, weblog_sql.DAILY_UNIQUE_CLIENTS, False),
    (weblog.burst_clients, weblog_sql.BURST_CLIENTS, False),
    (weblog.access_log_report, weblog_sql.ACCESS_LOG_REPORT, False),
    (weblog.client_sessions, weblog_sql.CLIENT_SESSIONS, False),
    (weblog.next_resource_pairs, weblog_sql.NEXT_RESOURCE_PAIRS, False),
    (weblog.traffic_anomaly_minutes, weblog_sql.TRAFFIC_ANOMALY_MINUTES, False),
    (weblog.stream_late_lines, weblog_sql.STREAM_LATE_LINES, False),
    (weblog.referrer_hosts, weblog_sql.REFERRER_HOSTS, False),
    (weblog.agent_families, weblog_sql.AGENT_FAMILIES, False),
    (weblog.server_daily_traffic, weblog_sql.SERVER_DAILY_TRAFFIC, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf001, query, sql, ordered):
    assert_same(query(spark, sf001), duck, sql, ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, duck_odd, odd, query, sql, ordered):
    assert_same(query(spark, odd), duck_odd, sql, ordered)
