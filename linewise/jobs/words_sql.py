"""Reference SQL for the word queries, in DuckDB's dialect.

Tokens split a line at single spaces with Java's rule (trailing empty tokens
dropped, an empty line is one empty token).  Folded words split at Unicode
white space, then NFC, lower-case, and strip non-alphanumeric edges.
"""

_WS_RE2 = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_RE2 = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"

TOKENS_CTE = """
tok AS (
  SELECT doc_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM text_lines
)"""

FOLDED_CTE = f"""
pieces AS (
  SELECT doc_name, line_no, regexp_split_to_array(nfc_normalize(value), '{_WS_RE2}+') AS p FROM text_lines
),
folded AS (
  SELECT doc_name, line_no,
         list_filter(list_transform(p, lambda x: regexp_replace(lower(x), '{_EDGE_RE2}', '', 'g')), lambda x: x <> '') AS w
  FROM pieces
)"""

TOKENIZE = f"""WITH {TOKENS_CTE}
SELECT doc_name, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS position, unnest(t) AS word FROM tok"""

WORD_COUNT = f"""WITH {TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT unnest(t) AS word FROM tok) GROUP BY word"""

WORD_COUNT_FOLDED = f"""WITH {FOLDED_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT unnest(w) AS word FROM folded) GROUP BY word"""

TOP_WORDS = f"""WITH {FOLDED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word,
       CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(w) AS word FROM folded) GROUP BY word ORDER BY rank LIMIT 20"""

WORD_DOCUMENT_FREQUENCY = f"""WITH {FOLDED_CTE}
SELECT word, CAST(count(DISTINCT doc_name) AS BIGINT) AS documents, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT doc_name, unnest(w) AS word FROM folded) GROUP BY word"""

BIGRAM_COUNT = f"""WITH {FOLDED_CTE}
SELECT first, second, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT unnest(w[1:len(w) - 1]) AS first, unnest(w[2:]) AS second FROM folded WHERE len(w) >= 2)
GROUP BY first, second"""

_FOLD = (
    f"list_filter(list_transform(regexp_split_to_array(nfc_normalize(value), '{_WS_RE2}+'), "
    f"lambda x: regexp_replace(lower(x), '{_EDGE_RE2}', '', 'g')), lambda x: x <> '')"
)

DOCUMENT_STATS = f"""SELECT doc_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '{_WS_RE2}*')) AS BIGINT) AS blank_lines,
       CAST(sum(len({_FOLD})) AS BIGINT) AS words,
       CAST(sum(length(value)) AS BIGINT) AS chars
FROM text_lines GROUP BY doc_name"""
