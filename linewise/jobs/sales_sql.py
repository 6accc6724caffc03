"""Reference SQL for the sales queries, in DuckDB's dialect.

Each constant states independently what one query returns over the raw
``sales_lines`` table.  Lines are split at single spaces with trailing empty
fields dropped; a line is good when its fourth field is a decimal number.
Totals are exact decimal sums returned as DOUBLE.
"""

PRICE_RE2 = (
    r"^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*$"
)

CHECKED_CTE = f"""
split AS (
  SELECT file_name, line_no, loaded_at, value, string_split(rtrim(value, ' '), ' ') AS fields
  FROM sales_lines
),
checked AS (
  SELECT *, CASE WHEN len(fields) >= 4 THEN regexp_extract(fields[4], '{PRICE_RE2}', 1) ELSE '' END AS ptxt
  FROM split
),
sales AS (
  SELECT file_name, line_no, loaded_at, fields[1] AS sale_date, fields[2] AS city, fields[3] AS product,
         CAST(ptxt AS DOUBLE) AS price, split_part(fields[1], '-', 1) AS year
  FROM checked WHERE ptxt <> ''
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS day
  FROM sales
)"""

_TOTAL = "CAST(sum(CAST(price AS DECIMAL(28,8))) AS DOUBLE)"

SALES_INGEST = f"""WITH {CHECKED_CTE}
SELECT file_name, line_no, loaded_at, sale_date, city, product, price, year FROM sales"""

SALES_BAD_LINES = f"""WITH {CHECKED_CTE}
SELECT file_name, line_no, loaded_at, value,
       CASE WHEN len(fields) < 4 THEN 'too_few_fields' ELSE 'bad_price' END AS reason
FROM checked WHERE ptxt = ''"""

SALES_BY_CITY = f"WITH {CHECKED_CTE} SELECT city, {_TOTAL} AS total FROM sales GROUP BY city ORDER BY city"

SALES_BY_CITY_YEAR = f"""WITH {CHECKED_CTE}
SELECT city, year, {_TOTAL} AS total FROM sales GROUP BY city, year ORDER BY city, year"""

SALES_YEAR = f"WITH {CHECKED_CTE} SELECT file_name, line_no, city, price, year FROM sales"

SORT_BY_KEY = f"""WITH {CHECKED_CTE}
SELECT CAST(row_number() OVER (ORDER BY city, year) AS INTEGER) AS position, city, year, total
FROM (SELECT city, year, {_TOTAL} AS total FROM sales GROUP BY city, year) ORDER BY position"""

SALES_CITY_REPORT = f"""WITH {CHECKED_CTE}
SELECT city, year, total, lines FROM (
  SELECT city, CAST(NULL AS VARCHAR) AS year, {_TOTAL} AS total, CAST(count(*) AS BIGINT) AS lines
  FROM sales GROUP BY city
  UNION ALL
  SELECT city, year, {_TOTAL}, CAST(count(*) AS BIGINT) FROM sales GROUP BY city, year)
ORDER BY city, year NULLS FIRST"""

REPORT_LINES_EXPORT = f"""WITH {CHECKED_CTE}
SELECT printf('%s: %.2f', city, CAST(round(sum(CAST(price AS DECIMAL(28,8))), 2) AS DOUBLE)) AS value
FROM sales GROUP BY city ORDER BY city"""

SALES_BY_PRODUCT = f"""WITH {CHECKED_CTE}
SELECT product, CAST(count(*) AS BIGINT) AS sales, {_TOTAL} AS total FROM sales GROUP BY product"""

SALES_MONTHLY_BY_CITY = f"""WITH {CHECKED_CTE}
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS sales, {_TOTAL} AS total
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2"""

SALES_CITY_YEAR_ROLLUP = f"""WITH {CHECKED_CTE}
SELECT 'city_year' AS level, city, year, CAST(count(*) AS BIGINT) AS sales, {_TOTAL} AS total
FROM sales GROUP BY city, year
UNION ALL SELECT 'city', city, NULL, CAST(count(*) AS BIGINT), {_TOTAL} FROM sales GROUP BY city
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), {_TOTAL} FROM sales"""

SALES_CITY_SHARE = f"""WITH {CHECKED_CTE},
per AS (SELECT city, sum(CAST(price AS DECIMAL(28,8))) AS t FROM sales GROUP BY city)
SELECT city, CAST(t AS DOUBLE) AS total,
       CAST(t AS DOUBLE) * 100 / CAST(sum(t) OVER () AS DOUBLE) AS share_pct
FROM per"""

SALES_YOY_GROWTH = f"""WITH {CHECKED_CTE},
per AS (SELECT city, CAST(year(day) AS INTEGER) AS year, {_TOTAL} AS total
        FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT a.city, a.year, a.total, b.total AS prev_total,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) * 100 / b.total END AS growth_pct
FROM per a LEFT JOIN per b ON a.city = b.city AND b.year = a.year - 1"""

SALES_RUNNING_TOTAL = f"""WITH {CHECKED_CTE},
per AS (SELECT city, day, sum(CAST(price AS DECIMAL(28,8))) AS t FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT city, day, CAST(t AS DOUBLE) AS day_total,
       CAST(sum(t) OVER (PARTITION BY city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total
FROM per"""

TOP_CITIES_PER_YEAR = f"""WITH {CHECKED_CTE},
per AS (SELECT year, city, {_TOTAL} AS total FROM sales GROUP BY 1, 2)
SELECT year, rank, city, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC, city) AS INTEGER) AS rank FROM per)
WHERE rank <= 3"""

_WS_RE2 = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SALES_BY_CITY_NORMALIZED = f"""WITH {CHECKED_CTE}
SELECT lower(regexp_replace(nfc_normalize(city), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')) AS city_key,
       CAST(count(*) AS BIGINT) AS sales, {_TOTAL} AS total
FROM sales GROUP BY 1"""

SALES_PRICE_STATS_BY_CITY = f"""WITH {CHECKED_CTE}
SELECT city, CAST(count(*) AS BIGINT) AS sales, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(CAST(price AS DECIMAL(28,8))) AS DOUBLE) / count(*) AS mean_price
FROM sales GROUP BY city"""

SALES_FILE_QUALITY = f"""WITH {CHECKED_CTE}
SELECT file_name, loaded_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ptxt = '') AS BIGINT) AS bad_lines,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE ptxt = '') / count(*) AS bad_pct,
       max(line_no) AS max_line_no
FROM checked GROUP BY file_name, loaded_at"""

SALES_LATEST_DELIVERY = """SELECT file_name, line_no, loaded_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, value) AS pick
  FROM sales_lines) WHERE pick = 1"""

SALES_WEEKDAY_PROFILE = f"""WITH {CHECKED_CTE}
SELECT city, CAST(isodow(day) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS sales, {_TOTAL} AS total
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2"""

SALES_PRODUCT_MIX_BY_CITY = f"""WITH {CHECKED_CTE},
per AS (SELECT city, year, product, sum(CAST(price AS DECIMAL(28,8))) AS t, count(*) AS n
        FROM sales GROUP BY 1, 2, 3)
SELECT city, year, product, CAST(n AS BIGINT) AS sales, CAST(t AS DOUBLE) AS total,
       CASE WHEN sum(t) OVER (PARTITION BY city, year) = 0 THEN NULL
            ELSE CAST(t AS DOUBLE) * 100 / CAST(sum(t) OVER (PARTITION BY city, year) AS DOUBLE) END AS share_pct
FROM per"""

SALES_FORECAST_BY_CITY = f"""WITH {CHECKED_CTE},
monthly AS (
  SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, sum(price) AS y
  FROM dated WHERE day IS NOT NULL GROUP BY 1, 2
),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly
),
filled AS (
  SELECT c.city, m.month, coalesce(y, 0) AS y, year(m.month) * 12 + month(m.month) AS x
  FROM (SELECT DISTINCT city FROM monthly) c CROSS JOIN months m
  LEFT JOIN monthly t ON t.city IS NOT DISTINCT FROM c.city AND t.month = m.month
)
SELECT city, CAST(max(month) + INTERVAL 1 MONTH AS DATE) AS month,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast_total,
       regr_slope(y, x) AS trend_per_month, count(*) AS months_used
FROM filled GROUP BY city"""
