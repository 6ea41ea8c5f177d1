"""The enrollment reports stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from chalkline.warehouse.sql import AT_RISK, PROFICIENT, WAREHOUSE, percent

_STATE_COLUMNS = "school_id, grade_level, ell_flag, iep_flag, frl_flag"

_TIMELINE = f"""{WAREHOUSE},
daily AS (
    SELECT *, change_type != 'withdraw' AS is_enrolled FROM enrollment_changes
    QUALIFY row_number() OVER (PARTITION BY student_id, effective_date ORDER BY change_id DESC) = 1),
spans AS (SELECT *, lead(effective_date) OVER (PARTITION BY student_id ORDER BY effective_date) AS ends FROM daily),
enrolled AS (
    FROM spans JOIN benchmark_windows ON effective_date <= test_date AND test_date < coalesce(ends, 'infinity')
    WHERE is_enrolled)
"""

STUDENT_VERSIONS = f"""{_TIMELINE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY effective_date)
              - row_number() OVER (PARTITION BY student_id, is_enrolled, {_STATE_COLUMNS} ORDER BY effective_date) AS island
    FROM spans)
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY min(effective_date))::INT AS version_no,
       {_STATE_COLUMNS}, min(effective_date) AS valid_from, if(bool_or(ends IS NULL), NULL, max(ends)) AS valid_to,
       bool_or(ends IS NULL) AS is_current
FROM islands WHERE is_enrolled GROUP BY student_id, island, {_STATE_COLUMNS}"""

SNAPSHOT_VERSIONS = f"""{_TIMELINE},
days AS (
    SELECT test_date, row_number() OVER (ORDER BY test_date) AS day_no,
           lead(test_date) OVER (ORDER BY test_date) AS next_day
    FROM (SELECT DISTINCT test_date FROM benchmark_windows)),
islands AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY student_id, {_STATE_COLUMNS} ORDER BY day_no) AS island
    FROM enrolled JOIN days USING (test_date))
SELECT student_id, {_STATE_COLUMNS}, min(test_date) AS valid_from,
       if(bool_or(next_day IS NULL), NULL, max(next_day)) AS valid_to
FROM islands GROUP BY student_id, island, {_STATE_COLUMNS}"""

RESULTS_WITH_STATE = f"""{_TIMELINE},
results AS (
    SELECT result_id, student_id, school_year, tested_at::DATE AS as_of_date FROM all_years
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC, is_live DESC) = 1)
SELECT results.*,
       CASE WHEN as_of_date IS NULL THEN 'no_date' WHEN change_id IS NULL THEN 'no_record'
            WHEN is_enrolled THEN 'enrolled' ELSE 'withdrawn' END AS status,
       if(is_enrolled, COLUMNS(['school_id', 'grade_level', 'ell_flag', 'iep_flag', 'frl_flag']), NULL)
FROM results ASOF LEFT JOIN daily ON results.student_id = daily.student_id AND as_of_date >= effective_date"""

PROFICIENCY_AS_OF_WINDOW = f"""{_TIMELINE}
SELECT school_id, grade_level, subject_id, window_id, count(*) AS n, {percent(PROFICIENT)} AS pct_proficient,
       {percent(AT_RISK)} AS pct_at_risk, avg(exact_score) AS avg_scaled_score
FROM standing JOIN enrolled USING (student_id, window_id) GROUP BY ALL"""

PARTICIPATION = f"""{_TIMELINE},
expected AS (SELECT *, unnest(['RDG', 'MTH']) AS subject_id FROM enrolled WHERE window_id IN ('W1', 'W2', 'W3'))
SELECT school_id, subject_id, window_id, count(*) AS n_expected, count(result_id) AS n_tested,
       count(*) - count(result_id) AS n_missing, 100 * count(result_id) / count(*) AS pct_tested
FROM expected LEFT JOIN standing USING (student_id, subject_id, window_id) GROUP BY ALL"""

TRANSFERS = f"""{_TIMELINE},
steps AS (
    SELECT *, lag(school_id) OVER (PARTITION BY student_id ORDER BY effective_date) AS from_school_id
    FROM daily WHERE is_enrolled AND school_id IS NOT NULL),
flows AS (
    SELECT from_school_id, school_id AS to_school_id, count(*) AS n_transfers,
           count(DISTINCT student_id) AS n_students
    FROM steps WHERE from_school_id != school_id AND (month(effective_date) >= 9 OR month(effective_date) <= 6)
    GROUP BY ALL)
SELECT flows.*, coalesce(back.n_transfers, 0) AS n_reverse, origin.district_id = goal.district_id AS same_district
FROM flows
LEFT JOIN flows back ON back.from_school_id = flows.to_school_id AND back.to_school_id = flows.from_school_id
LEFT JOIN schools origin ON origin.school_id = flows.from_school_id
LEFT JOIN schools goal ON goal.school_id = flows.to_school_id"""
