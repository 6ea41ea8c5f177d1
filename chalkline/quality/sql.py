"""The quality reports stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from collections.abc import Iterable

from chalkline.dashboard.sql import DASHBOARD
from chalkline.warehouse.sql import CATEGORIES, WAREHOUSE, trend_cells_query

_FACT = "fct_assessment_results"
_RECORD_IDS = {
    "students": "student_id",
    "schools": "school_id",
    "assessment_results": "result_id",
    "stg_students": "student_id",
    "stg_schools": "school_id",
    "stg_assessments": "result_id",
    "dim_student": "student_id",
    "dim_school": "school_id",
    "dim_subject": "subject_id",
    "dim_window": "window_id",
    _FACT: "result_id",
}


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


def _check_sql(kind: str, table: str, column: str, violations: str) -> str:
    return f"""SELECT '{kind}' AS check_name, '{table}' AS table_name, '{column}' AS column_name,
        count(*) AS n_violations, count(*) = 0 AS passed FROM (SELECT {column} FROM {table} {violations})"""


def _unique(table: str, column: str, nulls_fail: bool = False) -> str:
    return _check_sql(
        "unique",
        table,
        column,
        f"GROUP BY 1 HAVING count({'*' if nulls_fail else column}) > 1",
    )


def _not_null(table: str, column: str) -> str:
    return _check_sql("not_null", table, column, f"WHERE {column} IS NULL")


def _satisfies(
    kind: str, table: str, column: str, test: str, nulls_fail: bool = False
) -> str:
    return _check_sql(
        kind,
        table,
        column,
        f"WHERE if({column} IS NULL, {nulls_fail}, ({column} {test}) IS NOT TRUE)",
    )


def _relationships(
    table: str, column: str, parent: str, nulls_fail: bool = False
) -> str:
    return _satisfies(
        "relationships",
        table,
        column,
        f"IN (SELECT {column} FROM {parent})",
        nulls_fail,
    )


DECLARED_OUTCOMES = union_all(
    [
        *(
            check(table, column)
            for table, column in _RECORD_IDS.items()
            for check in (_unique, _not_null)
        ),
        _not_null("assessment_results", "student_id"),
        _not_null("stg_students", "grade_level"),
        _not_null("stg_assessments", "percentile_rank"),
        _not_null("stg_assessments", "scaled_score"),
        _not_null("dim_student", "grade_label"),
        _not_null(_FACT, "student_id"),
        _not_null(_FACT, "scaled_score"),
        _satisfies("accepted_values", "stg_students", "grade_level", "BETWEEN 0 AND 8"),
        _satisfies(
            "accepted_values",
            "stg_schools",
            "school_level",
            "IN ('Elementary', 'Middle')",
        ),
        _satisfies(
            "accepted_values",
            "stg_assessments",
            "benchmark_category",
            f"IN {CATEGORIES}",
        ),
        _satisfies("accepted_range", _FACT, "scaled_score", "BETWEEN 0 AND 1500"),
        _relationships("assessment_results", "student_id", "students"),
        *(
            _relationships(_FACT, f"{name}_id", f"dim_{name}")
            for name in ("student", "school", "subject", "window")
        ),
    ]
)
GATE_OUTCOMES = union_all(
    [
        _unique("dim_student", "student_id", nulls_fail=True),
        _not_null("dim_student", "student_id"),
        _unique(_FACT, "result_id", nulls_fail=True),
        _not_null(_FACT, "scaled_score"),
        _satisfies(
            "accepted_range",
            _FACT,
            "scaled_score",
            "BETWEEN 0 AND 1500",
            nulls_fail=True,
        ),
        _satisfies(
            "accepted_values",
            _FACT,
            "benchmark_category",
            f"IN {CATEGORIES}",
            nulls_fail=True,
        ),
        _relationships(_FACT, "student_id", "dim_student", nulls_fail=True),
        _relationships(_FACT, "school_id", "dim_school", nulls_fail=True),
        _satisfies(
            "accepted_values",
            "stg_students",
            "grade_level",
            "BETWEEN 0 AND 8",
            nulls_fail=True,
        ),
    ]
)

DECLARED_CHECKS = WAREHOUSE + DECLARED_OUTCOMES
GATE_CHECKS = WAREHOUSE + GATE_OUTCOMES

DUPLICATE_KEYS = union_all(
    f"""SELECT '{name}' AS check_name, concat_ws('|', {key}) AS key_value, count(*) AS n_rows,
        count(DISTINCT whole_row) AS n_distinct_rows
    FROM {table} whole_row WHERE {key.replace(",", " ||")} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for name, table, key in [
        ("student_id", "students", "student_id"),
        ("result_id", "assessment_results", "result_id"),
        (
            "result_grain",
            "assessment_results",
            "student_id, subject_id, school_year, window_id",
        ),
    ]
)

MISSING_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_RECORD_IDS[table]} AS record_id
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in [
        (
            "assessment_results",
            ["result_id", "student_id", "scaled_score", "percentile_rank"],
        ),
        ("students", ["student_id", "grade_level"]),
        ("schools", ["school_id"]),
    ]
    for column in columns
)

UNACCEPTED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value,
        count(*) AS n_rows, min({_RECORD_IDS[table]}) AS first_record_id
    FROM {table} WHERE {column} NOT {test} GROUP BY {column}"""
    for table, column, test in [
        ("assessment_results", "benchmark_category", f"IN {CATEGORIES}"),
        ("schools", "school_level", "IN ('Elementary', 'Middle')"),
        ("students", "grade_level", "BETWEEN 0 AND 8"),
    ]
)

OUT_OF_RANGE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_RECORD_IDS[table]} AS record_id,
        {column}::DOUBLE AS bad_value, if({column} < {low}, 'below', 'above') AS side
    FROM {table} WHERE {column} NOT BETWEEN {low} AND {high}"""
    for table, column, low, high in [
        ("assessment_results", "scaled_score", 0, 1500),
        ("assessment_results", "percentile_rank", 1, 99),
        ("students", "grade_level", 0, 8),
    ]
)

ORPHAN_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, child.{column} AS missing_key, count(*) AS n_rows
    FROM {table} child ANTI JOIN {parent} parent ON child.{column} = parent.{parent_key}
    WHERE child.{column} IS NOT NULL GROUP BY child.{column}"""
    for table, column, parent, parent_key in [
        ("assessment_results", "student_id", "students", "student_id"),
        ("assessment_results", "test_school_id", "schools", "school_id"),
        ("assessment_results", "subject_id", "subjects", "subject_id"),
        ("assessment_results", "window_id", "benchmark_windows", "window_id"),
        ("students", "school_id", "schools", "school_id"),
    ]
)

CONFLICTING_ENROLLMENTS = f"""{WAREHOUSE}
SELECT student_id, count(*) AS n_rows, count(DISTINCT saved.updated_at) AS n_versions,
       kept.school_id AS kept_school_id, kept.updated_at AS kept_updated_at,
       coalesce(list(DISTINCT saved.school_id ORDER BY saved.school_id)
           FILTER (saved.school_id IS NOT NULL AND saved.school_id IS DISTINCT FROM kept.school_id), [])
           AS other_school_ids,
       CASE WHEN bool_or(saved.school_id IS DISTINCT FROM kept.school_id) THEN 'school'
            WHEN bool_or(saved.grade_level IS DISTINCT FROM kept.grade_level) THEN 'grade'
            WHEN n_versions > 1 THEN 'other' ELSE 'copy' END AS conflict
FROM students saved JOIN roster kept USING (student_id)
GROUP BY student_id, kept.school_id, kept.updated_at HAVING count(*) > 1"""

# Every raw result with its reason for rejection, which is null if it is accepted.
VALIDATED_RESULTS = f"""{WAREHOUSE},
validated AS (
    SELECT result.*, CASE
        WHEN school_year IS DISTINCT FROM '2024-2025' THEN 'other_year'
        WHEN roster.student_id IS NULL THEN 'unknown_student'
        WHEN (grade_level BETWEEN 0 AND 8 AND school_id IN (SELECT school_id FROM schools)) IS NOT TRUE
            THEN 'invalid_student'
        WHEN (subject_id IN (SELECT subject_id FROM subjects)) IS NOT TRUE THEN 'unknown_subject'
        WHEN (window_id IN (SELECT window_id FROM benchmark_windows)) IS NOT TRUE THEN 'unknown_window'
        WHEN (scaled_score BETWEEN 0 AND 1500) IS NOT TRUE THEN 'bad_score'
        WHEN (percentile_rank BETWEEN 1 AND 99) IS NOT TRUE THEN 'bad_percentile'
        WHEN (benchmark_category IN {CATEGORIES}) IS NOT TRUE THEN 'bad_category' END AS fault
    FROM assessment_results result LEFT JOIN roster ON result.student_id = roster.student_id),
once AS (
    SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY fault, result_id ORDER BY loaded_at DESC) > 1,
                                 'repeat', NULL)) AS so_far
    FROM validated)
SELECT * EXCLUDE (fault, so_far),
       coalesce(so_far, if(row_number() OVER (PARTITION BY so_far, student_id, subject_id, window_id
                                              ORDER BY loaded_at DESC, result_id DESC) > 1, 'superseded', NULL))
           AS reason
FROM once"""

REJECTED_RESULTS = f"SELECT * EXCLUDE (test_school_id, tested_at) FROM ({VALIDATED_RESULTS}) WHERE reason IS NOT NULL"

RESULT_RECONCILIATION = f"""{DASHBOARD},
fates AS (
    SELECT subject_id, CASE WHEN school_year IS DISTINCT FROM '2024-2025' THEN 'year'
                            WHEN updated_at IS NULL THEN 'student'
                            WHEN (school_id IN (SELECT school_id FROM schools)) IS NOT TRUE THEN 'school'
                            WHEN window_id IS NULL THEN 'window' END AS lost_for
    FROM assessment_results LEFT JOIN roster USING (student_id)),
losses AS (
    SELECT subject_id, count(*) AS n_raw, count(*) FILTER (lost_for = 'year') AS n_other_year,
           count(*) FILTER (lost_for = 'student') AS n_no_student,
           count(*) FILTER (lost_for = 'school') AS n_no_school, count(*) FILTER (lost_for = 'window') AS n_no_window
    FROM fates GROUP BY ALL)
SELECT *,
       (SELECT coalesce(sum(n_assessments), 0)::BIGINT FROM rpt_proficiency_trends
        WHERE subject_id IS NOT DISTINCT FROM losses.subject_id) AS n_in_trends,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM benchmark_mix
        WHERE subject_id IS NOT DISTINCT FROM losses.subject_id) AS n_in_mix,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM drill
        WHERE subject_id IS NOT DISTINCT FROM losses.subject_id) AS n_in_drill
FROM losses"""

_CELL_KEY = "school_id, grade_label, subject_id, window_label, window_sort"
_DIFFERING_MEASURES = union_all(
    f"SELECT {_CELL_KEY}, '{name}', a.{name}, b.{name} FROM a JOIN b USING ({_CELL_KEY}) WHERE a.{name} != b.{name}"
    for name in ("avg_scaled_score", "avg_percentile", "pct_proficient", "pct_at_risk")
)

CONVENTION_DIFFERENCES = f"""{WAREHOUSE},
labelled AS (FROM star WHERE district_name || school_name || grade_label || subject_id || window_label IS NOT NULL),
a AS (FROM rpt_proficiency_trends),
b AS ({trend_cells_query("labelled", half_even=True)})
SELECT {_CELL_KEY}, 'n_assessments' AS measure, n_assessments::DOUBLE AS value_a, NULL::DOUBLE AS value_b
FROM a ANTI JOIN b USING ({_CELL_KEY})
UNION ALL {_DIFFERING_MEASURES}"""

ARRIVAL_LAGS = """
WITH first_delivered AS (
    SELECT *, if(tested_at <= loaded_at, loaded_at::DATE - tested_at::DATE, NULL)::INT AS lag
    FROM assessment_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1)
SELECT test_school_id, window_id, count(*) AS n_results, count(*) - count(lag) AS n_bad_clock,
       count(*) FILTER (lag > 7) AS n_late,
       list(lag ORDER BY lag NULLS LAST)[ceil(9 * count(lag) / 10)::BIGINT] AS p90_lag_days, max(lag) AS max_lag_days
FROM first_delivered GROUP BY ALL"""
