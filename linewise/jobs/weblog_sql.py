"""Reference SQL for the access-log queries, in DuckDB's dialect.

Each constant states independently what one query returns, over the raw
``access_lines`` table, and is used to test the Spark implementation.  The
log grammar is written again in RE2 syntax, with the same character classes
as the Java pattern the Spark code uses.
"""

# A whole valid log line, RE2 syntax; groups: ip, time, method, resource,
# status, size.
_WS = r" \t\n\x0B\f\r"
_TOKEN = rf"[^{_WS}]+"
LOG_LINE_RE2 = (
    rf"^({_TOKEN}) {_TOKEN} {_TOKEN} \[([^\]]+)\] "
    rf'"({_TOKEN}) ({_TOKEN}) {_TOKEN}" ([0-9]{{3}}) ([0-9]+|-)[^\r\n\x{{85}}\x{{2028}}\x{{2029}}]*$'
)
DATE_TIME_RE2 = (
    r"[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)


def _field(n: int) -> str:
    return f"regexp_extract(value, '{LOG_LINE_RE2}', {n})"


PARSED_CTE = f"""
parsed AS (
  SELECT server, file_name, line_no, received_at,
         {_field(1)} AS ip,
         {_field(2)} AS date_time,
         {_field(3)} AS method,
         {_field(4)} AS resource,
         CAST({_field(5)} AS INTEGER) AS status,
         CASE WHEN {_field(6)} = '-' THEN CAST(0 AS BIGINT)
              ELSE TRY_CAST({_field(6)} AS BIGINT) END AS response_size
  FROM access_lines
  WHERE regexp_full_match(value, '{LOG_LINE_RE2}')
),
timed AS (
  SELECT *, epoch(t) AS secs FROM (
    SELECT *, CASE WHEN regexp_full_match(date_time, '{DATE_TIME_RE2}')
                   THEN try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') END AS t
    FROM parsed) WHERE t IS NOT NULL
)"""

REQUEST_COUNT = f"WITH {PARSED_CTE} SELECT CAST(count(*) AS BIGINT) AS requests FROM parsed"

ERROR_COUNT = (
    f"WITH {PARSED_CTE} SELECT CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors FROM parsed"
)

ERROR_RATE = f"""WITH {PARSED_CTE}
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status >= 400) / count(*) END AS error_pct
FROM parsed"""

RESPONSE_BYTES_TOTAL = (
    f"WITH {PARSED_CTE} SELECT CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes FROM parsed"
)

RESPONSE_BYTES_AVG = f"WITH {PARSED_CTE} SELECT CAST(avg(response_size) AS DOUBLE) AS avg_bytes FROM parsed"

LOG_SUMMARY = f"""WITH {PARSED_CTE}
SELECT CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status >= 400) / count(*) END AS error_pct,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(avg(response_size) AS DOUBLE) AS avg_bytes
FROM parsed"""

REQUESTS_BY_IP = (
    f"WITH {PARSED_CTE} SELECT ip, CAST(count(*) AS BIGINT) AS requests FROM parsed GROUP BY ip"
)

REQUESTS_BY_RESOURCE = (
    f"WITH {PARSED_CTE} SELECT resource, CAST(count(*) AS BIGINT) AS requests FROM parsed GROUP BY resource"
)

REQUESTS_BY_METHOD = f"""WITH {PARSED_CTE}
SELECT method, CAST(count(*) AS BIGINT) AS requests FROM parsed GROUP BY method ORDER BY method"""

STATUS_DISTRIBUTION = f"""WITH {PARSED_CTE}
SELECT status, CAST(count(*) AS BIGINT) AS requests,
       CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER () AS pct
FROM parsed GROUP BY status ORDER BY status"""


def _top(key: str, k: int) -> str:
    return f"""WITH {PARSED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank,
       {key}, CAST(count(*) AS BIGINT) AS requests
FROM parsed GROUP BY {key} ORDER BY rank LIMIT {k}"""


TOP_IPS = _top("ip", 5)
TOP_RESOURCES = _top("resource", 5)

_PARSED_COLUMNS = (
    "file_name, line_no, received_at, ip, date_time, method, resource, status, response_size"
)

ACCESS_LOG_INGEST = f"WITH {PARSED_CTE} SELECT {_PARSED_COLUMNS} FROM parsed"

LOG_ERRORS = f"WITH {PARSED_CTE} SELECT {_PARSED_COLUMNS} FROM parsed WHERE status >= 400"

LOG_VALID_LINES = f"""SELECT server, file_name, line_no, received_at, value FROM access_lines
WHERE regexp_full_match(value, '{LOG_LINE_RE2}')"""

ACCESS_LOG_REJECTS = f"""SELECT server, file_name, line_no, received_at, value FROM access_lines
WHERE NOT coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)"""

ACCESS_LINES_DEDUP = """SELECT server, file_name, line_no, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, value, server) AS pick
  FROM access_lines) WHERE pick = 1"""

ACCESS_FILE_QUALITY = f"""SELECT file_name, min(server) AS server,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE NOT regexp_full_match(value, '{LOG_LINE_RE2}')) AS BIGINT) AS invalid_rows,
       max(line_no) AS max_line_no,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM access_lines GROUP BY file_name"""

_HOUR = "to_timestamp(floor(secs / 3600) * 3600)"
_MINUTE = "to_timestamp(floor(secs / 60) * 60)"
_DAY = "CAST(DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS DATE)"

REQUESTS_PER_HOUR = f"""WITH {PARSED_CTE}
SELECT {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes
FROM timed GROUP BY 1"""

ERROR_RATE_BY_SERVER_HOUR = f"""WITH {PARSED_CTE}
SELECT server, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status >= 400) / count(*) AS error_pct
FROM timed GROUP BY 1, 2"""

ERRORS_BY_RESOURCE = f"""WITH {PARSED_CTE}
SELECT resource, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status >= 500) AS BIGINT) AS server_errors,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status >= 400) / count(*) AS error_pct
FROM parsed GROUP BY resource HAVING count(*) FILTER (WHERE status >= 400) > 0"""

CLIENT_PROFILE = f"""WITH {PARSED_CTE},
withtime AS (
  SELECT *, CASE WHEN regexp_full_match(date_time, '{DATE_TIME_RE2}')
                 THEN try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') END AS t
  FROM parsed)
SELECT ip, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(count(DISTINCT resource) AS BIGINT) AS distinct_resources,
       min(t) AS first_seen, max(t) AS last_seen
FROM withtime GROUP BY ip"""

TOP_RESOURCES_BY_BYTES = f"""WITH {PARSED_CTE}
SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(response_size), 0) DESC, resource) AS INTEGER) AS rank,
       resource, CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(count(*) AS BIGINT) AS requests
FROM parsed GROUP BY resource ORDER BY rank LIMIT 10"""

TOP_IPS_PER_DAY = f"""WITH {PARSED_CTE},
counts AS (SELECT {_DAY} AS day, ip, CAST(count(*) AS BIGINT) AS requests FROM timed GROUP BY 1, 2)
SELECT day, rank, ip, requests FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 3"""

_SECTION = """CASE WHEN starts_with(split_part(resource, '?', 1), '/')
     THEN '/' || split_part(substr(split_part(resource, '?', 1), 2), '/', 1)
     ELSE '(other)' END"""

RESOURCE_PATH_ROLLUP = f"""WITH {PARSED_CTE}
SELECT {_SECTION} AS section, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes
FROM parsed GROUP BY 1"""

METHOD_STATUS_MATRIX = f"""WITH {PARSED_CTE}
SELECT method, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, CAST(count(*) AS BIGINT) AS requests
FROM parsed GROUP BY 1, 2"""

DAILY_UNIQUE_CLIENTS = f"""WITH {PARSED_CTE}
SELECT {_DAY} AS day, CAST(count(DISTINCT ip) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS requests
FROM timed GROUP BY 1"""

BURST_CLIENTS = f"""WITH {PARSED_CTE}
SELECT ip, {_MINUTE} AS minute, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors
FROM timed GROUP BY 1, 2 HAVING count(*) >= 30"""

ACCESS_LOG_REPORT = f"""WITH {PARSED_CTE},
s AS (SELECT CAST(count(*) AS DOUBLE) AS requests,
             CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) AS errors,
             CASE WHEN count(*) = 0 THEN NULL
                  ELSE CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status >= 400) / count(*) END AS error_pct,
             CAST(coalesce(sum(response_size), 0) AS DOUBLE) AS total_bytes,
             CAST(avg(response_size) AS DOUBLE) AS avg_bytes
      FROM parsed),
ips AS (SELECT ip AS item, count(*) AS n,
               row_number() OVER (ORDER BY count(*) DESC, ip) AS rank FROM parsed GROUP BY ip),
res AS (SELECT resource AS item, count(*) AS n,
               row_number() OVER (ORDER BY count(*) DESC, resource) AS rank FROM parsed GROUP BY resource)
SELECT 'summary' AS section, 'requests' AS item, CAST(NULL AS INTEGER) AS rank, requests AS value, CAST(NULL AS DOUBLE) AS pct FROM s
UNION ALL SELECT 'summary', 'errors', NULL, errors, NULL FROM s
UNION ALL SELECT 'summary', 'error_pct', NULL, error_pct, NULL FROM s
UNION ALL SELECT 'summary', 'total_bytes', NULL, total_bytes, NULL FROM s
UNION ALL SELECT 'summary', 'avg_bytes', NULL, avg_bytes, NULL FROM s
UNION ALL SELECT 'top_ips', item, CAST(rank AS INTEGER), CAST(n AS DOUBLE), NULL FROM ips WHERE rank <= 5
UNION ALL SELECT 'top_resources', item, CAST(rank AS INTEGER), CAST(n AS DOUBLE), NULL FROM res WHERE rank <= 5
UNION ALL SELECT 'status', CAST(status AS VARCHAR), NULL, CAST(count(*) AS DOUBLE),
                 CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER () FROM parsed GROUP BY status
UNION ALL SELECT 'methods', method, NULL, CAST(count(*) AS DOUBLE), NULL FROM parsed GROUP BY method"""


_SESSIONS_CTE = """
flagged AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t, file_name, line_no, resource) IS NULL
                   OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY ip ORDER BY t, file_name, line_no, resource))
                      > 1800000000
                 THEN 1 ELSE 0 END AS new
  FROM timed
),
sessions AS (
  SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY t, file_name, line_no, resource
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)"""

CLIENT_SESSIONS = f"""WITH {PARSED_CTE}, {_SESSIONS_CTE}
SELECT ip, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(count(DISTINCT resource) AS BIGINT) AS distinct_resources
FROM sessions GROUP BY ip, sid"""

NEXT_RESOURCE_PAIRS = f"""WITH {PARSED_CTE}, {_SESSIONS_CTE},
steps AS (
  SELECT split_part(resource, '?', 1) AS from_path,
         lead(split_part(resource, '?', 1)) OVER (PARTITION BY ip, sid ORDER BY t, file_name, line_no, resource)
           AS to_path
  FROM sessions
)
SELECT from_path, to_path, CAST(count(*) AS BIGINT) AS steps FROM steps WHERE to_path IS NOT NULL GROUP BY 1, 2"""

TRAFFIC_ANOMALY_MINUTES = f"""WITH {PARSED_CTE},
m AS (SELECT CAST(floor(secs / 60) AS BIGINT) AS mi, count(*) AS requests FROM timed GROUP BY 1),
r AS (SELECT range AS mi FROM range((SELECT min(mi) FROM m), (SELECT max(mi) FROM m) + 1)),
f AS (SELECT r.mi, CAST(coalesce(m.requests, 0) AS HUGEINT) AS requests FROM r LEFT JOIN m USING (mi)),
w AS (
  SELECT mi, requests, sum(requests) OVER win AS s, sum(requests * requests) OVER win AS ss, count(*) OVER win AS n
  FROM f WINDOW win AS (ORDER BY mi ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(mi * 60) AS minute, CAST(requests AS BIGINT) AS requests,
       CAST(s AS DOUBLE) / 60 AS baseline_mean, sqrt(CAST(60 * ss - s * s AS DOUBLE) / 3600) AS baseline_sd
FROM w WHERE n = 60 AND 60 * requests - s > 0 AND (60 * requests - s) * (60 * requests - s) > 9 * (60 * ss - s * s)"""

STREAM_LATE_LINES = f"""WITH {PARSED_CTE},
r AS (SELECT server, epoch_us(received_at) AS arr, epoch_us(t) AS ev, secs FROM timed),
m AS (SELECT *, max(ev) OVER (ORDER BY arr RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)
SELECT server, {_DAY} AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prev_max IS NOT NULL AND ev < prev_max - 600000000) AS BIGINT) AS late_rows,
       CAST(max(floor((arr - ev) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM m GROUP BY 1, 2"""


# The grammar up to the size, then the quoted referrer and agent.
_UP_TO_SIZE_RE2 = rf'^{_TOKEN} {_TOKEN} {_TOKEN} \[[^\]]+\] "{_TOKEN} {_TOKEN} {_TOKEN}" [0-9]{{3}} (?:[0-9]+|-)'
REFERRER_RE2 = _UP_TO_SIZE_RE2 + ' "([^"]*)"'
AGENT_RE2 = _UP_TO_SIZE_RE2 + ' "[^"]*" "([^"]*)"'

_TAILED_CTE = f"""
tailed AS (
  SELECT {_field(1)} AS ip, CAST({_field(5)} AS INTEGER) AS status,
         CASE WHEN {_field(6)} = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST({_field(6)} AS BIGINT) END AS response_size,
         regexp_extract(value, '{REFERRER_RE2}', 1) AS referrer,
         regexp_extract(value, '{AGENT_RE2}', 1) AS agent
  FROM access_lines WHERE regexp_full_match(value, '{LOG_LINE_RE2}')
)"""

REFERRER_HOSTS = f"""WITH {_TAILED_CTE}
SELECT lower(regexp_extract(referrer, '^https?://([^/?#]*)', 1)) AS host,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM tailed WHERE starts_with(referrer, 'http://') OR starts_with(referrer, 'https://')
GROUP BY 1"""

AGENT_FAMILIES = f"""WITH {_TAILED_CTE}
SELECT CASE WHEN agent = '' OR agent = '-' THEN 'none'
            WHEN regexp_matches(lower(agent), 'probe|monitor|uptime') THEN 'monitoring'
            WHEN regexp_matches(lower(agent), 'bot|crawl|spider|slurp') THEN 'crawler'
            WHEN regexp_matches(lower(agent), 'curl|wget|python-requests|httpclient|go-http-client|java/') THEN 'cli'
            WHEN regexp_matches(lower(agent), 'mozilla') THEN 'browser'
            ELSE 'other' END AS family,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM tailed GROUP BY 1"""

SERVER_DAILY_TRAFFIC = f"""WITH {PARSED_CTE}
SELECT server, {_DAY} AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM timed GROUP BY 1, 2"""
