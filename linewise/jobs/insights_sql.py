"""Reference SQL (DuckDB) for troubles, visits, serving times and the reports per
student, city and document.  Each states plainly what one query returns."""

from linewise.jobs.marks_sql import MARKS_LATEST_UPSERT
from linewise.jobs.sales_sql import SALES_INGEST
from linewise.jobs.weblog_sql import PARSED_CTE
from linewise.jobs.words_sql import FOLDED_CTE

SERVER_ERROR_BURSTS = f"""WITH {PARSED_CTE},
minutes AS (
  SELECT server, CAST(floor(secs / 60) AS BIGINT) AS m, count(*) AS n, count(*) FILTER (WHERE status >= 400) AS e
  FROM timed GROUP BY ALL HAVING 100 * e > 50 * n
),
starts AS (SELECT *, m - coalesce(lag(m) OVER (PARTITION BY server ORDER BY m), -9) > 1 AS fresh FROM minutes),
runs AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY server ORDER BY m) AS run FROM starts)
SELECT server, make_timestamp(min(m) * 60000000) AS burst_start, make_timestamp(max(m) * 60000000) AS burst_end,
       count(*) AS minutes, CAST(sum(n) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors, 100.0 * sum(e) / sum(n) AS error_pct
FROM runs GROUP BY server, run"""

GUESSED_LOGINS = f"""WITH {PARSED_CTE},
attempts AS (SELECT ip, secs, status FROM timed WHERE method = 'POST' AND split_part(resource, '?', 1) = '/login'),
good AS (SELECT ip, secs, count(*) AS logins FROM attempts WHERE status < 400 GROUP BY ALL)
SELECT g.ip, make_timestamp(CAST(g.secs * 1000000 AS BIGINT)) AS login_time, any_value(logins) AS logins, count(*) AS failures
FROM good g JOIN attempts a ON a.ip = g.ip AND a.status IN (401, 403) AND a.secs < g.secs AND a.secs >= g.secs - 600
GROUP BY g.ip, g.secs HAVING count(*) >= 10"""

_SESSIONS = f"""{PARSED_CTE},
gaps AS (SELECT *, secs - lag(secs) OVER (PARTITION BY ip ORDER BY secs) > 1800 AS apart FROM timed),
visits AS (
  SELECT ip, secs, status, split_part(resource, '?', 1) AS path,
         count(*) FILTER (WHERE apart) OVER (PARTITION BY ip ORDER BY secs) AS visit FROM gaps
)"""

CHECKOUT_FUNNEL = f"""WITH {_SESSIONS},
begun AS (
  SELECT ip, visit, min(secs) AS secs, min(secs) FILTER (WHERE status < 400 AND starts_with(path, '/products/')) AS product
  FROM visits GROUP BY ALL
),
cart AS (
  SELECT b.ip, b.visit, min(v.secs) AS cart FROM begun b JOIN visits v
  ON v.ip = b.ip AND v.visit = b.visit AND v.status < 400 AND v.path = '/cart' AND v.secs >= b.product GROUP BY ALL
),
done AS (
  SELECT DISTINCT c.ip, c.visit FROM cart c JOIN visits v
  ON v.ip = c.ip AND v.visit = c.visit AND v.status < 400 AND v.path = '/checkout' AND v.secs >= c.cart
),
deepest AS (
  SELECT CAST(make_timestamp(CAST(b.secs * 1000000 AS BIGINT)) AS DATE) AS day,
         CASE WHEN d.ip IS NOT NULL THEN 3 WHEN c.ip IS NOT NULL THEN 2 ELSE 1 END AS deepest
  FROM begun b LEFT JOIN cart c USING (ip, visit) LEFT JOIN done d USING (ip, visit) WHERE b.product IS NOT NULL
)
SELECT day, CAST(step AS INTEGER) AS step, count(*) FILTER (WHERE deepest >= step) AS sessions,
       100.0 * count(*) FILTER (WHERE deepest >= step) / count(*) AS pct
FROM deepest, range(1, 4) AS steps(step) GROUP BY ALL"""

RELATED_PRODUCTS = f"""WITH {_SESSIONS},
seen AS (SELECT DISTINCT ip, visit, path AS page FROM visits WHERE status < 400 AND path LIKE '/products/_%'),
n AS (SELECT page, count(*) AS n FROM seen GROUP BY page),
pairs AS (
  SELECT a.page, b.page AS related_page, count(*) AS sessions
  FROM seen a JOIN seen b ON a.ip = b.ip AND a.visit = b.visit AND a.page <> b.page GROUP BY ALL
),
scored AS (
  SELECT p.*, p.sessions / (x.n + y.n - p.sessions) AS score
  FROM pairs p JOIN n x ON x.page = p.page JOIN n y ON y.page = p.related_page
)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY score DESC, related_page) AS INTEGER) AS rank, related_page, sessions, score
FROM scored QUALIFY rank <= 5"""

CLIENT_RETENTION = f"""WITH {PARSED_CTE},
weeks AS (SELECT DISTINCT ip, CAST(date_trunc('week', make_timestamp(CAST(secs * 1000000 AS BIGINT))) AS DATE) AS week FROM timed),
cohorts AS (SELECT ip, min(week) AS cohort_week FROM weeks GROUP BY ip)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS clients,
       100.0 * count(*) / any_value(size) AS pct
FROM weeks JOIN cohorts USING (ip) JOIN (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week"""

BROKEN_LINKS = f"""WITH {PARSED_CTE.replace("SELECT server,", "SELECT value, server,", 1).replace(" CAST(", " TRY_CAST(")},
links AS (
  SELECT p.*, regexp_extract(value, '" [0-9]{{3}} (?:[0-9]+|-) "([^"]*)"', 1) AS referrer,
         CASE WHEN regexp_full_match(date_time, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9:]{{8}} [+-][0-9]{{4}}')
              THEN try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') END AS t
  FROM parsed p WHERE status IN (404, 410)
)
SELECT split_part(referrer, '?', 1) AS source, split_part(resource, '?', 1) AS target,
       count(*) AS hits, count(DISTINCT ip) AS clients, make_timestamp(CAST(epoch(max(t)) * 1000000 AS BIGINT)) AS last_hit
FROM links WHERE starts_with(referrer, 'http://') OR starts_with(referrer, 'https://') GROUP BY ALL"""

_SERVED = f"""{PARSED_CTE.replace("access_lines", "timed_lines").replace("SELECT server,", "SELECT value, server,", 1)},
served AS (
  SELECT *, CAST(floor(secs / 3600) AS BIGINT) AS h, split_part(resource, '?', 1) AS path, CAST(taken AS BIGINT) AS us
  FROM (SELECT *, regexp_extract(value, '" [0-9]{{3}} (?:[0-9]+|-)(?:.*")? ([0-9]{{1,12}})$', 1) AS taken FROM timed) WHERE taken <> ''
)"""

LATENCY_PERCENTILES = f"""WITH {_SERVED}
SELECT server, make_timestamp(h * 3600000000) AS hour, count(*) AS requests, quantile_disc(us, 0.5) AS p50_us,
       quantile_disc(us, 0.95) AS p95_us, quantile_disc(us, 0.99) AS p99_us, max(us) AS max_us
FROM served GROUP BY server, h"""

SLOW_RESOURCES = f"""WITH {_SERVED}
SELECT path, count(*) AS requests, count(*) FILTER (WHERE us > 1000000) AS slow_requests,
       100.0 * count(*) FILTER (WHERE us > 1000000) / count(*) AS slow_pct,
       quantile_disc(us, 0.95) AS p95_us, CAST(sum(us) / 1000000 AS DOUBLE) AS total_seconds
FROM served GROUP BY path HAVING slow_requests > 0"""

# The peak is reached when some request begins, or is there as the hour begins.
PEAK_CONCURRENCY = f"""WITH {_SERVED.replace("FROM timed_lines", '''FROM (
    SELECT * FROM timed_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, value, server) = 1)''')},
spans AS (SELECT server, CAST(secs * 1000000 AS BIGINT) AS a, CAST(secs * 1000000 AS BIGINT) + us AS b FROM served WHERE us > 0),
hours AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM spans),
instants AS (SELECT DISTINCT server, h, greatest(a, h * 3600000000) AS moment FROM hours),
busy AS (
  SELECT i.server, i.h, i.moment, count(*) AS n FROM instants i
  JOIN hours s ON s.server = i.server AND s.h = i.h AND s.a <= i.moment AND i.moment < s.b GROUP BY ALL
)
SELECT server, make_timestamp(h * 3600000000) AS hour, n AS peak, make_timestamp(moment) AS peak_at
FROM busy QUALIFY row_number() OVER (PARTITION BY server, h ORDER BY n DESC, moment) = 1"""

CITY_PRICE_OUTLIERS = f"""WITH sales AS ({SALES_INGEST}),
q AS (SELECT city, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM sales WHERE price > 0 GROUP BY city),
r AS (SELECT city, q1 * pow(q1 / q3, 1.5) AS low, q3 * pow(q3 / q1, 1.5) AS high FROM q)
SELECT file_name, line_no, loaded_at, sale_date, city, product, price, low, high
FROM sales LEFT JOIN r USING (city) WHERE price <= 0 OR price < low OR price > high"""

STUDENT_TERM_RESULTS = f"""WITH current AS ({MARKS_LATEST_UPSERT}),
usable AS (SELECT *, CASE WHEN NOT isnan(mark) AND mark BETWEEN 0 AND 20 THEN mark END AS good FROM current)
SELECT student_id, term, count(*) AS courses, count(good) AS marked, count(*) FILTER (WHERE good >= 11) AS passed, avg(good) AS mean_mark
FROM usable GROUP BY ALL"""

DOCUMENT_KEYWORDS = f"""WITH {FOLDED_CTE},
counts AS (SELECT doc_name, word, count(*) AS occurrences FROM (SELECT doc_name, unnest(w) AS word FROM folded) GROUP BY ALL),
spread AS (SELECT word, count(*) AS documents FROM counts GROUP BY word),
scored AS (
  SELECT doc_name, word, occurrences, occurrences * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / documents) AS score
  FROM counts JOIN spread USING (word)
)
SELECT doc_name, CAST(row_number() OVER (PARTITION BY doc_name ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, occurrences, score
FROM scored QUALIFY rank <= 10"""
