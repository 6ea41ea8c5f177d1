"""The dashboard's datasets stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from chalkline.warehouse.sql import WAREHOUSE, rounded_mean, rounded_percent

_SPRING_METRICS = f"""{rounded_percent("is_proficient")} AS pct_proficient_spring,
    {rounded_percent("is_at_risk")} AS pct_at_risk_spring"""
_GROWTH_METRICS = f"""{rounded_mean("scaled_growth")} AS avg_growth,
    {rounded_percent("growth_flag = 'Strong Growth'")} AS pct_strong_growth"""
_DRILL_METRICS = f"""count(*) AS n, {rounded_percent("is_proficient")} AS pct_proficient,
    {rounded_percent("is_at_risk")} AS pct_at_risk, {rounded_mean("scaled_score", scale=1)} AS avg_scaled
    FROM star WHERE window_id = 'W3' GROUP BY ALL"""
_PRIORITY_ORDER = "priority_score DESC, student_id, subject_id, spring_score, spring_pr, benchmark_category, scaled_growth"

DASHBOARD = f"""{WAREHOUSE},
meta AS (
    SELECT '2024-2025' AS school_year, (SELECT count(DISTINCT student_id) FROM students) AS n_students,
           count(*) AS n_schools, count(DISTINCT district_name) AS n_districts,
           (SELECT count(*) FROM this_year) AS n_assessments
    FROM schools),
kpis AS (
    FROM (SELECT {_SPRING_METRICS} FROM fct_assessment_results WHERE window_id = 'W3')
    POSITIONAL JOIN (SELECT {_GROWTH_METRICS} FROM rpt_student_growth)),
trends AS (
    SELECT district_name, subject_id, window_label, window_sort,
           {rounded_mean("cell.pct_proficient")} AS pct_proficient,
           {rounded_mean("cell.avg_scaled_score")} AS avg_scaled_score,
           {rounded_mean("cell.pct_at_risk")} AS pct_at_risk
    FROM rpt_proficiency_trends cell GROUP BY ALL),
benchmark_mix AS (
    SELECT district_name, subject_id, window_label, window_sort, benchmark_category, count(*) AS n
    FROM star WHERE window_id IN ('W1', 'W2', 'W3') GROUP BY ALL),
drill AS (SELECT district_name, school_name, grade_label, subject_id, {_DRILL_METRICS}),
growth_flags AS (SELECT district_name, subject_id, growth_flag, count(*) AS n FROM rpt_student_growth GROUP BY ALL),
at_risk_top AS (FROM rpt_at_risk_cohorts ORDER BY {_PRIORITY_ORDER} LIMIT 40)
"""

HEADER = DASHBOARD + "FROM meta"
HEADLINE = DASHBOARD + "FROM kpis"
TRENDS = DASHBOARD + "FROM trends"
BENCHMARK_MIX = DASHBOARD + "FROM benchmark_mix"
DRILL = DASHBOARD + "FROM drill"
GROWTH_FLAGS = DASHBOARD + "FROM growth_flags"
TOP_AT_RISK = DASHBOARD + "FROM at_risk_top"
SUBJECT_NAMES = "SELECT subject_id, subject_name FROM subjects"

TOP_AT_RISK_BY_FILTER = f"""{WAREHOUSE},
settings AS (
    SELECT DISTINCT district_name AS filter_district, subject_id AS filter_subject
    FROM rpt_at_risk_cohorts GROUP BY CUBE (district_name, subject_id))
SELECT settings.*, row_number() OVER (
           PARTITION BY filter_district, filter_subject
           ORDER BY priority_score DESC, student_id, subject_id, spring_score, spring_pr, benchmark_category,
                    scaled_growth) AS list_rank, roster.*
FROM settings JOIN rpt_at_risk_cohorts roster
  ON (filter_district IS NULL OR filter_district = district_name)
 AND (filter_subject IS NULL OR filter_subject = subject_id)
QUALIFY list_rank <= 40"""

MIX_SHARES = f"""{DASHBOARD}
SELECT *, n / sum(n) OVER (PARTITION BY district_name, subject_id, window_label, window_sort) AS share
FROM benchmark_mix"""

WEIGHTED_TRENDS = f"""{WAREHOUSE}
SELECT district_name, subject_id, window_label, window_sort, count(*) AS n_assessments,
       {rounded_percent("is_proficient")} AS pct_proficient, {rounded_mean("scaled_score")} AS avg_scaled_score,
       {rounded_percent("is_at_risk")} AS pct_at_risk
FROM star GROUP BY ALL"""

DRILL_LEVELS = f"""{WAREHOUSE}
SELECT 'grade' AS drill_level, district_name, school_name, grade_label, subject_id, {_DRILL_METRICS}
UNION ALL SELECT 'school', district_name, school_name, NULL, subject_id, {_DRILL_METRICS}
UNION ALL SELECT 'district', district_name, NULL, NULL, subject_id, {_DRILL_METRICS}"""

_GROUP_BY_FILTERS = """GROUP BY CUBE (district_name, subject_id)
    HAVING (grouping(district_name) = 1 OR district_name IS NOT NULL)
       AND (grouping(subject_id) = 1 OR subject_id IS NOT NULL)"""

HEADLINE_BY_FILTER = f"""{WAREHOUSE},
spring AS (
    SELECT district_name, subject_id, count(*) AS n_spring, {_SPRING_METRICS}
    FROM fct_assessment_results LEFT JOIN schools USING (school_id) WHERE window_id = 'W3' {_GROUP_BY_FILTERS}),
growth AS (SELECT district_name, subject_id, {_GROWTH_METRICS} FROM rpt_student_growth {_GROUP_BY_FILTERS})
SELECT spring.*, avg_growth, pct_strong_growth
FROM spring LEFT JOIN growth ON spring.district_name IS NOT DISTINCT FROM growth.district_name
                            AND spring.subject_id IS NOT DISTINCT FROM growth.subject_id
WHERE n_spring > 0"""

_SECTION_ORDER = {
    "meta": "school_year",
    "kpis": "avg_growth",
    "trends": "district_name, subject_id, window_label, window_sort",
    "benchmark_mix": "district_name, subject_id, window_label, window_sort, benchmark_category",
    "drill": "district_name, school_name, grade_label, subject_id",
    "growth_flags": "district_name, subject_id, growth_flag",
    "at_risk_top": _PRIORITY_ORDER,
}
_SECTION_VALUES = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, item_no, field_name, field
    FROM (SELECT row_number() OVER (ORDER BY {order}) AS item_no,
                 struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::VARCHAR) FROM {section})
    UNPIVOT (field FOR field_name IN (COLUMNS(* EXCLUDE (item_no))))"""
    for section, order in _SECTION_ORDER.items()
)

DOCUMENT_VALUES = f"""{DASHBOARD}
SELECT section, item_no, field_name,
       if(field.kind IN ('VARCHAR', 'BOOLEAN'), NULL, field.text)::DOUBLE AS number_value,
       if(field.kind IN ('VARCHAR', 'BOOLEAN'), field.text, NULL) AS text_value
FROM ({_SECTION_VALUES})
UNION ALL SELECT 'subjects', 1, subject_id, NULL, subject_name FROM subjects"""
