"""What the batch jobs must leave behind, stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from collections.abc import Iterable

from chalkline.quality.sql import DECLARED_OUTCOMES, VALIDATED_RESULTS, union_all
from chalkline.uploads.sql import ACCEPTED_ROWS
from chalkline.warehouse.models import TABLES, VIEWS
from chalkline.warehouse.sql import WAREHOUSE, fact_query, model_ctes


def row_counts_sql(names: Iterable[str]) -> str:
    return union_all(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
        for name in names
    )


VIEW_ROW_COUNTS = WAREHOUSE + row_counts_sql(VIEWS)
TABLE_ROW_COUNTS = WAREHOUSE + row_counts_sql(TABLES)

# A model is skipped exactly if something upstream of it breaks a check. The only check that can lose its
# parent while its own table is still built is that of the fact's schools.
GATED_STATUSES = f"""{WAREHOUSE},
sizes AS ({row_counts_sql(["students", "schools", "assessment_results", *VIEWS, *TABLES])}),
excessive AS (
    SELECT allowed_pct, table_name, column_name
    FROM (SELECT *, unnest([0, 3]) AS allowed_pct FROM ({DECLARED_OUTCOMES})) JOIN sizes USING (table_name)
    WHERE 100 * n_violations > allowed_pct * n_rows),
failing AS (
    FROM excessive
    WHERE NOT (table_name = 'fct_assessment_results' AND column_name = 'school_id'
               AND allowed_pct IN (SELECT allowed_pct FROM excessive WHERE table_name IN ('schools', 'stg_schools')))),
lineage AS (
    SELECT model_name, unnest(parents) AS parent FROM (VALUES
        ('stg_students', ['students']), ('stg_schools', ['schools']), ('stg_assessments', ['assessment_results']),
        ('dim_student', ['stg_students']), ('dim_school', ['stg_schools']),
        ('dim_subject', ['stg_assessments']), ('dim_window', ['stg_assessments']),
        ('fct_assessment_results', ['stg_assessments', 'dim_student']),
        ('rpt_student_growth', ['fct_assessment_results', 'dim_student', 'dim_school']),
        ('rpt_proficiency_trends', ['fct_assessment_results', 'dim_student', 'dim_school', 'dim_window']),
        ('rpt_at_risk_cohorts', ['fct_assessment_results', 'dim_student', 'dim_school', 'rpt_student_growth'])
    ) AS listed (model_name, parents)),
upstream AS (
    WITH RECURSIVE reached AS (
        FROM lineage
        UNION
        SELECT reached.model_name, lineage.parent FROM reached JOIN lineage ON reached.parent = lineage.model_name)
    FROM reached),
attempts AS (
    SELECT unnest([0, 3]) AS allowed_pct, table_name AS model_name, n_rows AS size
    FROM sizes WHERE table_name IN (SELECT model_name FROM lineage)),
statuses AS (
    SELECT *, CASE
        WHEN (allowed_pct, model_name) IN
             (SELECT allowed_pct, model_name FROM upstream JOIN failing ON parent = table_name) THEN 'skipped'
        WHEN (allowed_pct, model_name) IN (SELECT allowed_pct, table_name FROM failing) THEN 'failed'
        ELSE 'built' END AS status
    FROM attempts)
SELECT allowed_pct, model_name, status, if(status = 'skipped', NULL, size) AS n_rows FROM statuses"""

HARDENED_AT_RISK_ROSTER = f"""
WITH accepted AS (FROM ({VALIDATED_RESULTS}) WHERE reason IS NULL), {model_ctes(results="accepted")}
FROM rpt_at_risk_cohorts"""

LOADED_FACT = WAREHOUSE + fact_query("last_delivered", also="loaded_at")

_VALUE_COLUMNS = "result_id, student_id, subject_id, window_id, school_year, scaled_score, percentile_rank, benchmark_category"

CORRECTED_RESULTS = f"""{WAREHOUSE},
deciding AS (
    FROM result_corrections
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT {_VALUE_COLUMNS}, correction_id FROM deciding WHERE change_type != 'void'
UNION ALL SELECT {_VALUE_COLUMNS}, NULL FROM last_delivered ANTI JOIN deciding USING (result_id)"""

BACKFILL_EFFECT = f"""{WAREHOUSE},
placed AS (
    SELECT school_year, window_id, result_id,
           max(loaded_at) FILTER (NOT is_live) AS closed_at, max(loaded_at) FILTER (is_live) AS live_at
    FROM all_years GROUP BY ALL)
SELECT school_year, window_id, count(closed_at) AS n_before, count(*) AS n_after,
       count(*) FILTER (live_at >= closed_at) AS n_replaced, count(live_at) > 0 AS rewritten
FROM placed GROUP BY ALL"""

RESTATED_CELLS = f"""{WAREHOUSE},
on_time AS (FROM assessment_results WHERE loaded_at < '2025-05-27'),
first_report AS (WITH {model_ctes(results="on_time")} FROM rpt_proficiency_trends)
SELECT b.school_id, b.grade_label, b.subject_id, b.window_label, b.window_sort,
       a.n_assessments AS old_n_assessments, b.n_assessments AS new_n_assessments,
       a.avg_scaled_score AS old_avg_scaled_score, b.avg_scaled_score AS new_avg_scaled_score,
       a.pct_proficient AS old_pct_proficient, b.pct_proficient AS new_pct_proficient
FROM rpt_proficiency_trends b LEFT JOIN first_report a
    ON (a.school_id, a.grade_label, a.subject_id, a.window_label, a.window_sort)
       IS NOT DISTINCT FROM (b.school_id, b.grade_label, b.subject_id, b.window_label, b.window_sort)
WHERE a.n_assessments IS DISTINCT FROM b.n_assessments"""

_VALUE_COLUMNS = "student_id, subject_id, window_id, result_id, school_year, scaled_score, percentile_rank, benchmark_category"

OFFICIAL_RESULTS = f"""
WITH pooled AS (
    SELECT {_VALUE_COLUMNS}, 'feed' AS source, loaded_at AS arrived_at FROM assessment_results
    UNION ALL BY NAME
    SELECT {_VALUE_COLUMNS}, 'upload' AS source, received_at AS arrived_at, file_id, line_no
    FROM ({ACCEPTED_ROWS}) JOIN extract_files USING (file_id)),
delivered AS (
    FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY result_id ORDER BY arrived_at DESC, source, file_id DESC, line_no DESC) = 1),
deciding AS (
    FROM result_corrections
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC, correction_id DESC) = 1),
standing AS (
    SELECT {_VALUE_COLUMNS}, source, arrived_at FROM delivered ANTI JOIN deciding USING (result_id)
    UNION ALL
    SELECT {_VALUE_COLUMNS}, 'correction', coalesce(arrived_at, received_at)
    FROM deciding LEFT JOIN (SELECT result_id, arrived_at FROM delivered) USING (result_id) WHERE change_type != 'void')
SELECT *, count(*) OVER sitting AS n_results FROM standing
WHERE school_year = '2024-2025' AND student_id || subject_id || window_id IS NOT NULL
  AND scaled_score BETWEEN 0 AND 1500
WINDOW sitting AS (PARTITION BY student_id, subject_id, window_id)
QUALIFY row_number() OVER (sitting ORDER BY arrived_at DESC, result_id DESC) = 1"""
