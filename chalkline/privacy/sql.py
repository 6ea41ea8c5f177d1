"""The protected reports stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from chalkline.warehouse.sql import AT_RISK, PROFICIENT, WAREHOUSE, percent

GRADE_REPORT = f"""{WAREHOUSE},
spring AS (FROM standing JOIN roster USING (student_id) WHERE window_id = 'W3'),
grades AS (
    SELECT school_id, subject_id, grade_level, count(*) AS size, {percent(PROFICIENT)} AS pct FROM spring GROUP BY ALL),
cells AS (
    SELECT *, false AS is_total,
           sum(size) FILTER (size < 10) OVER (PARTITION BY school_id, subject_id) < 10
           AND row_number() OVER (PARTITION BY school_id, subject_id, size < 10 ORDER BY size, grade_level) = 1
               AS is_needed
    FROM grades
    UNION ALL SELECT school_id, subject_id, NULL, count(*), {percent(PROFICIENT)}, true, false FROM spring GROUP BY ALL)
SELECT school_id, subject_id, is_total, grade_level,
       CASE WHEN size < 10 THEN 'small' WHEN is_needed THEN 'complement' ELSE 'none' END AS suppression,
       if(suppression = 'none', size, NULL) AS n, if(suppression = 'none', pct, NULL) AS pct_proficient
FROM cells"""

VISIBLE_AT_RISK_STUDENTS = f"""{WAREHOUSE},
at_risk AS (
    FROM standing JOIN roster USING (student_id) JOIN schools USING (school_id) WHERE window_id = 'W3' AND {AT_RISK})
SELECT staff_id, student_id, subject_id, student.school_id, benchmark_category, min(grant_id) AS grant_id
FROM at_risk student JOIN staff_grants scope ON CASE staff_role
    WHEN 'district_admin' THEN scope.district_id = student.district_id
    WHEN 'principal' THEN scope.school_id = student.school_id
    WHEN 'teacher' THEN scope.school_id = student.school_id AND scope.grade_level = student.grade_level END
WHERE valid_from <= '2025-06-01' AND coalesce(valid_to > '2025-06-01', true) GROUP BY ALL"""

# The research extract, but with each student's id where their token belongs.
IDENTIFIED_RESEARCH_EXTRACT = f"""{WAREHOUSE},
profiled AS (
    SELECT student_id, district_id, grade_level, upper(gender) AS gender,
           (ell_flag OR iep_flag OR frl_flag) IS TRUE AS has_support_need, subject_id, window_id, scaled_score
    FROM standing JOIN roster USING (student_id) LEFT JOIN schools USING (school_id))
FROM profiled
QUALIFY count(DISTINCT student_id) OVER (PARTITION BY district_id, grade_level, gender, has_support_need) >= 10"""

_NULL_STUDENT_PREDICATE = "OR student_id IS NULL AND result_id IN (FROM their_results)"
_EXTRA_ERASURE_PREDICATES = {"students": "", "enrollment_changes": ""} | dict.fromkeys(
    ["assessment_results", "assessment_history", "result_corrections"],
    _NULL_STUDENT_PREDICATE,
)
_MARKED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, student_id, (student_id IN (FROM leavers) {also}) IS TRUE AS is_erased FROM {name}"
    for name, also in _EXTRA_ERASURE_PREDICATES.items()
)

ERASURE_AUDIT = f"""
WITH leavers AS (
    SELECT student_id FROM enrollment_changes
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY effective_date DESC, change_id DESC) = 1
        AND change_type = 'withdraw' AND effective_date < '2025-06-01'),
their_results AS (
    SELECT result_id
    FROM (FROM assessment_results UNION ALL BY NAME FROM assessment_history UNION ALL BY NAME FROM result_corrections)
    WHERE student_id IN (FROM leavers))
SELECT table_name, count(*) AS n_before, count(*) FILTER (is_erased) AS n_erased,
       count(*) FILTER (NOT is_erased) AS n_after, count(DISTINCT student_id) FILTER (is_erased) AS n_leavers,
       count(DISTINCT student_id) FILTER (NOT is_erased) AS n_students_after
FROM ({_MARKED_ROWS}) GROUP BY ALL"""
