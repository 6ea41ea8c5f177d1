import pytest

from chalkline import rules
from chalkline.warehouse import queries, reports, sql
from chalkline.warehouse.models import Warehouse
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    parse_timestamp,
    result,
    collect_sorted_rows,
    student,
    write_tables,
)


@parametrize_queries(
    {
        queries.stg_students: sql.STAGED_STUDENTS,
        queries.stg_schools: sql.STAGED_SCHOOLS,
        queries.stg_assessments: sql.STAGED_ASSESSMENTS,
        queries.dim_student: sql.STUDENT_DIMENSION,
        queries.dim_school: sql.SCHOOL_DIMENSION,
        queries.dim_subject: sql.SUBJECT_DIMENSION,
        queries.dim_window: sql.WINDOW_DIMENSION,
        queries.fct_assessment_results: sql.RESULT_FACT,
        queries.star_join: sql.WIDE_FACT,
        queries.rpt_proficiency_trends: sql.PROFICIENCY_TRENDS,
        queries.rpt_student_growth: sql.STUDENT_GROWTH,
        queries.rpt_at_risk_cohorts: sql.AT_RISK_ROSTER,
        queries.percentile_band: sql.CATEGORY_COMPARISON,
        queries.norm_percentile: sql.NORM_SCORES,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_student_labels(spark, tmp_path):
    students = [
        student("1", first_name="old", updated_at=parse_timestamp("2020-01-01")),
        student(
            "1", first_name="d'ORVA-lek ÉMO", last_name="ǆaß", grade_level=0, gender="f"
        ),
        student("2", last_name=None, grade_level=99, ell_flag=None),
        student(
            "3",
            first_name=" a\tb",
            last_name="",
            grade_level=None,
            ell_flag=None,
            frl_flag=True,
        ),
    ]
    dim_df = queries.dim_student(spark, write_tables(tmp_path, students=students))
    assert collect_sorted_rows(
        dim_df,
        "student_id",
        "student_name",
        "grade_label",
        "gender",
        "has_support_need",
    ) == [
        ("1", "D'orva-lek Émo ǅaß", "K", "F", False),
        ("2", None, "99", "F", None),
        ("3", " A\tb ", None, "F", True),
    ]


def test_growth_flags_and_priorities_at_their_thresholds(spark, tmp_path):
    no_row = object()
    cases = {
        "a": (100.2, 130.2, 40),
        "b": (118.2, 128.2, 25),
        "c": (128.3, 123.3, 24),
        "d": (300.0, 294.9, 1),
        "e": (no_row, 200.0, 9),
        "f": (None, 200.0, 24),
        "g": (200.0, 229.9, None),
    }
    results = [
        result(student_id, "W1", fall)
        for student_id, (fall, _, _) in cases.items()
        if fall is not no_row
    ]
    results += [
        result(student_id, "W3", spring, percentile)
        for student_id, (_, spring, percentile) in cases.items()
    ]
    students = [
        student(student_id, iep_flag=student_id in "deg") for student_id in cases
    ]
    data_dir = write_tables(tmp_path, students=students, assessment_results=results)

    assert collect_sorted_rows(
        queries.rpt_student_growth(spark, data_dir),
        "student_id",
        "scaled_growth",
        "growth_flag",
    ) == [
        ("a", 30.0, "Strong Growth"),
        ("b", 10.0, "On Track"),
        ("c", -5.0, "Flat"),
        ("d", -5.1, "Declining"),
        ("f", None, "Declining"),
        ("g", 29.9, "On Track"),
    ]
    priorities = collect_sorted_rows(
        queries.rpt_at_risk_cohorts(spark, data_dir), "student_id", "priority_score"
    )
    assert dict(priorities) == {"c": 41, "d": 74, "e": 41, "f": 16, "g": 10}

    low_cutoff_df = reports.student_growth(
        *Warehouse.from_parquet(spark, data_dir).star(), rules.GrowthCutoffs(strong=10)
    )
    assert collect_sorted_rows(
        low_cutoff_df.filter("growth_flag = 'Strong Growth'"), "student_id"
    ) == [("a",), ("b",), ("g",)]


@pytest.mark.parametrize(
    ("half_even", "expected"), [(False, (81.3, 6.3)), (True, (81.2, 6.2))]
)
def test_percentage_rounding_modes(spark, tmp_path, half_even, expected):
    results = [result("1", "W1", percentile_rank=rank) for rank in [50] * 65 + [5] * 5]
    results += [result("1", "W1", benchmark_category=None) for _ in range(10)]
    data_dir = write_tables(
        tmp_path, students=[student("1")], assessment_results=results
    )
    warehouse = Warehouse.from_parquet(spark, data_dir)
    report_df = reports.proficiency_trends(
        *warehouse.star(), warehouse["benchmark_windows"], half_even
    )
    assert collect_sorted_rows(report_df, "pct_proficient", "pct_at_risk") == [expected]


def test_norm_percentiles_round_half_even_and_are_clamped(spark, tmp_path):
    expected = {
        280.0: 50,
        320.0: 56,
        400.0: 66,
        240.0: 44,
        1500.0: 99,
        -5.0: 18,
        None: None,
    }
    results = [result("1", "W1", score) for score in expected]
    data_dir = write_tables(
        tmp_path, students=[student("1", grade_level=0)], assessment_results=results
    )
    assert (
        dict(
            collect_sorted_rows(
                queries.norm_percentile(spark, data_dir),
                "scaled_score",
                "norm_percentile",
            )
        )
        == expected
    )


def test_staging_views_can_be_queried_by_name(spark, small_dir):
    last_year_df = queries.stg_assessments(spark, small_dir, school_year="2023-2024")
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT school_year FROM stg_assessments")
    ) == [("2023-2024",)]
    assert spark.catalog.getTable("stg_assessments").isTemporary
    assert all(small_dir in path for path in last_year_df.inputFiles())


def test_dimension_write_is_idempotent(spark, small_dir, tmp_path):
    first, second = (
        collect_sorted_rows(queries.dim_school(spark, small_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
