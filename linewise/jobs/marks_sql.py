"""Reference SQL for the exam-mark queries, in DuckDB's dialect."""

_MARKS_COLUMNS = "entry_id, student_id, course, term, mark, recorded_at"

MARKS_SHIFT = "SELECT entry_id, student_id, course, term, mark + 1 AS mark, recorded_at FROM marks"

MARKS_THRESHOLD = f"SELECT {_MARKS_COLUMNS} FROM marks WHERE mark >= 12 AND NOT isnan(mark)"

MARKS_PASSING_REPORT = """SELECT entry_id, student_id, course, term, mark + 1 AS mark, recorded_at
FROM marks WHERE mark + 1 >= 12 AND NOT isnan(mark)"""

MARKS_VALIDATE = """SELECT entry_id, student_id, course, term, mark, reason FROM (
  SELECT *, CASE WHEN mark IS NULL THEN 'missing'
                 WHEN isnan(mark) THEN 'not_a_number'
                 WHEN mark < 0 OR mark > 20 THEN 'out_of_range'
                 WHEN NOT coalesce(regexp_full_match(course, '[A-Z]{3}-[0-9]{3}'), false) THEN 'bad_course'
            END AS reason
  FROM marks) WHERE reason IS NOT NULL"""

LATEST_CTE = """
latest AS (
  SELECT student_id, course_key, term, entry_id, mark, recorded_at FROM (
    SELECT *, upper(replace(course, ' ', '')) AS course_key,
           row_number() OVER (PARTITION BY student_id, upper(replace(course, ' ', '')), term
                              ORDER BY recorded_at DESC, entry_id DESC) AS pick
    FROM marks) WHERE pick = 1
),
current AS (SELECT * FROM latest WHERE mark IS NOT NULL AND NOT isnan(mark))"""

MARKS_LATEST_UPSERT = f"WITH {LATEST_CTE} SELECT * FROM latest"

MARKS_COURSE_STATS = f"""WITH {LATEST_CTE}
SELECT course_key, term, CAST(count(*) AS BIGINT) AS students, avg(mark) AS mean_mark,
       min(mark) AS min_mark, max(mark) AS max_mark,
       CAST(count(*) FILTER (WHERE mark + 1 >= 12) AS BIGINT) AS passing
FROM current GROUP BY course_key, term"""

MARKS_RANK_IN_COURSE = f"""WITH {LATEST_CTE}
SELECT course_key, term, student_id, mark,
       CAST(rank() OVER (PARTITION BY course_key, term ORDER BY mark DESC) AS INTEGER) AS rank
FROM current"""

MARKS_GRADE_HISTOGRAM = f"""WITH {LATEST_CTE}
SELECT term, CASE WHEN mark < 0 THEN -1 WHEN mark > 20 THEN 20 WHEN mark = 20 THEN 19
                  ELSE CAST(floor(mark) AS INTEGER) END AS band,
       CAST(count(*) AS BIGINT) AS students
FROM current GROUP BY 1, 2"""

MARKS_TERM_PROGRESS = f"""WITH {LATEST_CTE}
SELECT student_id, course_key, term, mark,
       lag(term) OVER (PARTITION BY student_id, course_key ORDER BY term) AS previous_term,
       lag(mark) OVER (PARTITION BY student_id, course_key ORDER BY term) AS previous_mark,
       mark - lag(mark) OVER (PARTITION BY student_id, course_key ORDER BY term) AS change
FROM current"""
