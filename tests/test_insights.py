import math
import statistics
from bisect import bisect_left, bisect_right

from chalkline.insights import queries, sql
from chalkline.warehouse.sql import WAREHOUSE
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    parametrize_queries,
    result,
    collect_sorted_rows,
    write_tables,
)


@parametrize_queries(
    {
        queries.student_drill: sql.WINDOW_SCORES,
        queries.growth_percentiles: sql.PEER_GROWTH_PERCENTILES,
        queries.persistent_risk: sql.RISK_STREAKS,
        queries.school_caseloads: sql.CASELOADS,
        queries.band_transitions: sql.BAND_TRANSITIONS,
        queries.year_over_year: sql.SPRING_TO_SPRING,
        queries.school_growth_anomalies: sql.GROWTH_ANOMALIES,
        queries.school_rankings: sql.RANKINGS,
        queries.peer_schools: sql.PEER_SCHOOLS,
        queries.subgroup_gaps: sql.PROFICIENCY_GAPS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_flags_only_growth_beyond_five_deviations(spark, tmp_path):
    growth_values = [14.9, 19.0, 19.0, 20.0, 20.0, 20.0, 21.0, 25.0, 25.1]
    results = [
        result(
            f"{school_idx}/{student_idx}",
            window_id,
            score,
            test_school_id=str(school_idx),
        )
        for school_idx, growth in enumerate(growth_values)
        for student_idx in range(10)
        for window_id, score in [("W1", 100.0), ("W3", 100 + growth)]
    ]
    schools_df = queries.school_growth_anomalies(
        spark, write_tables(tmp_path, assessment_results=results)
    )
    assert collect_sorted_rows(
        schools_df.filter("anomaly != 'none'"), "avg_growth", "anomaly"
    ) == [(14.9, "low"), (25.1, "high")]


def test_confidence_limits_are_about_sqrt_n_ranks_from_median(spark, data_dir):
    statement = f"""{WAREHOUSE}
        SELECT (district_id, subject_id), list(growth::DOUBLE ORDER BY growth)
        FROM standing_growth JOIN roster USING (student_id) JOIN schools USING (school_id)
        WHERE district_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    groups = dict(query_duckdb(data_dir, statement).fetchall())
    assert groups
    for row in queries.growth_confidence(spark, data_dir).collect():
        growth_values = groups.pop(row[:2])
        n = len(growth_values)
        sqrt_n = math.sqrt(len(growth_values))
        outer_rank = math.floor(n / 2 - 1.1 * sqrt_n)
        inner_rank = math.ceil(n / 2 - 0.9 * sqrt_n)
        assert (row.n, round(row.median_growth, 6)) == (
            n,
            round(statistics.median(growth_values), 6),
        )
        assert (
            growth_values[outer_rank - 1] <= row.ci_low <= growth_values[inner_rank - 1]
        )
        assert growth_values[-inner_rank] <= row.ci_high <= growth_values[-outer_rank]
    assert not groups


def test_approx_local_norms_are_within_rank_tolerance(spark, data_dir):
    statement = f"""{WAREHOUSE}
        SELECT (subject_id, grade_level, window_id), list(scaled_score ORDER BY scaled_score)
        FROM standing JOIN roster USING (student_id) WHERE grade_level BETWEEN 0 AND 8 GROUP BY ALL"""
    groups = dict(query_duckdb(data_dir, statement).fetchall())
    norms = queries.approx_local_norms(spark, data_dir).collect()
    assert {row[:4] for row in norms} == {
        (*group, pct) for group in groups for pct in (10, 25, 40, 50, 75, 90)
    }
    for row in norms:
        scores = groups[row[:3]]
        assert row.n == len(scores) and row.cut_score in scores
        assert bisect_left(scores, row.cut_score) <= row.n * (row.pct + 1) / 100 + 1
        assert bisect_right(scores, row.cut_score) >= row.n * (row.pct - 1) / 100 - 1


def test_approx_students_tested_is_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    statement = f"""{WAREHOUSE}
        SELECT (district_id, school_year), (count(*), count(DISTINCT student_id))
        FROM all_years JOIN schools ON test_school_id = school_id
        WHERE student_id || school_year || district_id IS NOT NULL GROUP BY CUBE (district_id, school_year)"""
    exact_counts = dict(query_duckdb(data_dir, statement).fetchall())
    for row in queries.approx_students_tested(spark, data_dir).collect():
        n_results, n_students = exact_counts.pop(row[:2])
        assert row.n_results == n_results
        assert abs(row.approx_students - n_students) <= max(0.03 * n_students, 1)
    assert not exact_counts
