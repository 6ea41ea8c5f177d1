"""The warehouse stated plainly in DuckDB's SQL, with no regard for scale. The tests hold the jobs to it.

``WAREHOUSE`` is a ``WITH`` clause over the raw tables that the statements of the other packages build on.
"""

PROFICIENT = "benchmark_category = 'At/Above Benchmark'"
AT_RISK = "benchmark_category IN ('Intervention', 'Urgent Intervention')"
CATEGORIES = "('At/Above Benchmark', 'On Watch', 'Intervention', 'Urgent Intervention')"


def rounded_quotient(
    numerator: str, denominator: str, scale: int = 10, half_even: bool = False
) -> str:
    """The quotient of two whole numbers, rounded to a multiple of ``1 / scale`` in integer arithmetic."""
    size = f"abs({numerator})::HUGEINT * {scale}"
    divisor = f"nullif({denominator}, 0)"
    tie_break = f"({size} // {divisor}) % 2" if half_even else "1"
    steps = f"{size} // {divisor} + (2 * ({size} % {divisor}) + {tie_break} > {divisor})::INT"
    return f"(sign({numerator}) * ({steps}))::DOUBLE / {scale}"


def rounded_percent(condition: str, half_even: bool = False) -> str:
    return rounded_quotient(
        f"100 * count(*) FILTER ({condition})", "count(*)", half_even=half_even
    )


def rounded_mean(column: str, scale: int = 10, half_even: bool = False) -> str:
    return rounded_quotient(
        f"sum(round({column} * 10)::BIGINT)", f"10 * count({column})", scale, half_even
    )


def percent(condition: str) -> str:
    return f"100 * count(*) FILTER ({condition}) / count(*)"


def _title_case(name: str) -> str:
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower({name}), ' ')], ' ')"


def trend_cells_query(star: str, half_even: bool = False) -> str:
    return f"""
    SELECT district_name, school_id, school_name, grade_label, subject_id, window_label, window_sort,
           count(*) AS n_assessments,
           {rounded_mean("scaled_score", half_even=half_even)} AS avg_scaled_score,
           {rounded_mean("percentile_rank", half_even=half_even)} AS avg_percentile,
           {rounded_percent("is_proficient", half_even)} AS pct_proficient,
           {rounded_percent("is_at_risk", half_even)} AS pct_at_risk
    FROM {star} GROUP BY ALL"""


def fact_query(results: str, also: str = "") -> str:
    return f"""
    SELECT result_id, student_id, school_id, subject_id, window_id, window_sort, school_year, scaled_score,
           percentile_rank, benchmark_category, {PROFICIENT} AS is_proficient, {AT_RISK} AS is_at_risk, {also}
    FROM {results} LEFT JOIN roster USING (student_id) LEFT JOIN benchmark_windows USING (window_id)"""


def model_ctes(results: str = "assessment_results", students: str = "students") -> str:
    """The models as common table expressions over the two named relations and the other raw tables."""
    return f"""
roster AS (FROM {students} QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC) = 1),
this_year AS (FROM {results} WHERE school_year = '2024-2025'),
stg_students AS (
    SELECT student_id, {_title_case("first_name")} AS first_name, {_title_case("last_name")} AS last_name,
           grade_level, school_id, upper(gender) AS gender,
           ell_flag AS is_ell, iep_flag AS has_iep, frl_flag AS is_frl, updated_at
    FROM {students}),
stg_schools AS (FROM schools),
stg_assessments AS (
    SELECT result_id, student_id, subject_id, subject_name, window_id, window_label, window_sort, test_date,
           school_year, scaled_score, percentile_rank, benchmark_category
    FROM this_year LEFT JOIN subjects USING (subject_id) LEFT JOIN benchmark_windows USING (window_id)),
dim_student AS (
    SELECT student_id, first_name, last_name, first_name || ' ' || last_name AS student_name, grade_level,
           if(grade_level = 0, 'K', grade_level::VARCHAR) AS grade_label, school_id, gender,
           is_ell, has_iep, is_frl, is_ell OR has_iep OR is_frl AS has_support_need
    FROM stg_students QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC) = 1),
dim_school AS (FROM schools),
dim_subject AS (FROM (SELECT DISTINCT subject_id FROM this_year) LEFT JOIN subjects USING (subject_id)),
dim_window AS (
    SELECT *, '2024-2025' AS school_year
    FROM (SELECT DISTINCT window_id FROM this_year) LEFT JOIN benchmark_windows USING (window_id)),
fct_assessment_results AS ({fact_query("this_year")}),
star AS (
    SELECT fact.*, school_name, district_id, district_name, school_level, grade_label, student_name,
           has_support_need, is_ell, has_iep, is_frl, window_label
    FROM fct_assessment_results fact JOIN schools USING (school_id) JOIN dim_student USING (student_id)
    LEFT JOIN benchmark_windows USING (window_id)
    WHERE fact.window_id IS NOT NULL),
rpt_proficiency_trends AS ({trend_cells_query("star")}),
rpt_student_growth AS (
    SELECT student_id, b.student_name, b.grade_label, b.district_name, b.school_name, subject_id,
           a.scaled_score AS fall_score, b.scaled_score AS spring_score,
           (b.scaled_score::DECIMAL(18, 1) - a.scaled_score::DECIMAL(18, 1))::DOUBLE AS scaled_growth,
           b.percentile_rank - a.percentile_rank AS percentile_change,
           a.benchmark_category AS fall_band, b.benchmark_category AS spring_band,
           CASE WHEN scaled_growth >= 30 THEN 'Strong Growth' WHEN scaled_growth >= 10 THEN 'On Track'
                WHEN scaled_growth >= -5 THEN 'Flat' ELSE 'Declining' END AS growth_flag
    FROM star a JOIN star b USING (student_id, subject_id)
    WHERE a.window_id = 'W1' AND b.window_id = 'W3'),
rpt_at_risk_cohorts AS (
    SELECT student_id, star.student_name, star.grade_label, star.district_name, star.school_name, subject_id,
           scaled_score AS spring_score, percentile_rank AS spring_pr, benchmark_category,
           scaled_growth, growth_flag, is_ell, has_iep, is_frl,
           if(percentile_rank < 40, 40 - percentile_rank, 0) + if(scaled_growth < 0, 25, 0)
               + if(has_support_need, 10, 0) AS priority_score
    FROM star LEFT JOIN rpt_student_growth USING (student_id, subject_id)
    WHERE window_id = 'W3' AND is_at_risk)"""


WAREHOUSE = f"""WITH {model_ctes()},
last_delivered AS (
    FROM assessment_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1),
all_years AS (SELECT *, true AS is_live FROM assessment_results UNION ALL SELECT *, false FROM assessment_history),
standing_all_years AS (
    SELECT *, scaled_score::DECIMAL(18, 1) AS exact_score FROM all_years
    WHERE student_id || subject_id || window_id || school_year IS NOT NULL AND scaled_score BETWEEN 0 AND 1500
    QUALIFY row_number() OVER (PARTITION BY student_id, subject_id, window_id, school_year
                               ORDER BY loaded_at DESC, result_id DESC, is_live DESC) = 1),
standing AS (
    SELECT *, scaled_score::DECIMAL(18, 1) AS exact_score FROM this_year
    WHERE student_id || subject_id || window_id IS NOT NULL AND scaled_score BETWEEN 0 AND 1500
    QUALIFY row_number() OVER (PARTITION BY student_id, subject_id, window_id
                               ORDER BY loaded_at DESC, result_id DESC) = 1),
standing_growth AS (
    SELECT student_id, subject_id, b.test_school_id, a.scaled_score AS fall_score,
           b.scaled_score AS spring_score, b.exact_score - a.exact_score AS growth
    FROM standing a JOIN standing b USING (student_id, subject_id)
    WHERE a.window_id = 'W1' AND b.window_id = 'W3')
"""

STAGED_STUDENTS = WAREHOUSE + "FROM stg_students"
STAGED_SCHOOLS = WAREHOUSE + "FROM stg_schools"
STAGED_ASSESSMENTS = WAREHOUSE + "FROM stg_assessments"
STUDENT_DIMENSION = WAREHOUSE + "FROM dim_student"
SCHOOL_DIMENSION = WAREHOUSE + "FROM dim_school"
SUBJECT_DIMENSION = WAREHOUSE + "FROM dim_subject"
WINDOW_DIMENSION = WAREHOUSE + "FROM dim_window"
RESULT_FACT = WAREHOUSE + "FROM fct_assessment_results"
WIDE_FACT = WAREHOUSE + "FROM star"
PROFICIENCY_TRENDS = WAREHOUSE + "FROM rpt_proficiency_trends"
STUDENT_GROWTH = WAREHOUSE + "FROM rpt_student_growth"
AT_RISK_ROSTER = WAREHOUSE + "FROM rpt_at_risk_cohorts"

CATEGORY_COMPARISON = """
SELECT result_id, percentile_rank, benchmark_category AS supplied_category,
       CASE WHEN percentile_rank >= 40 THEN 'At/Above Benchmark' WHEN percentile_rank >= 25 THEN 'On Watch'
            WHEN percentile_rank >= 10 THEN 'Intervention' WHEN percentile_rank < 10 THEN 'Urgent Intervention'
       END AS computed_category,
       supplied_category = computed_category AS agrees
FROM assessment_results"""

NORM_SCORES = f"""{WAREHOUSE},
expected AS (
    SELECT *, 250 + 95 * grade_level + if(subject_name = 'Reading', 30, -10) AS expected_score,
           CASE WHEN scaled_score < 50 THEN 50 WHEN scaled_score > 1400 THEN 1400 ELSE scaled_score END AS held
    FROM this_year LEFT JOIN roster USING (student_id) LEFT JOIN subjects USING (subject_id)),
scored AS (
    SELECT *, {rounded_quotient("80000 + 22 * round(10 * (held - expected_score))::BIGINT", "1600", 1, True)} AS unheld
    FROM expected)
SELECT result_id, student_id, subject_id, grade_level, scaled_score, expected_score::DOUBLE AS expected_score,
       (held - expected_score) / 160 AS z_score,
       CASE WHEN unheld < 1 THEN 1 WHEN unheld > 99 THEN 99 ELSE unheld END::INT AS norm_percentile
FROM scored"""
