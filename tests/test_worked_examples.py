"""Answers worked out by hand, and laws that the answers must obey, for queries that are otherwise held to SQL."""

import pytest
from pyspark.sql.functions import col

from chalkline.dashboard import queries as dashboard
from chalkline.enrollment import queries as enrollment
from chalkline.insights import queries as insights
from chalkline.privacy import queries as privacy
from chalkline.quality import queries as quality
from chalkline.warehouse import queries as warehouse
from tests.support import (
    LOOKUPS,
    enrollment_change,
    day,
    parse_timestamp,
    result,
    collect_sorted_rows,
    school,
    student,
    write_tables,
)

HIGH, LOW = 90, 5


@pytest.fixture
def answer(spark, tmp_path):
    def run(query, *columns, **tables):
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path / query.__name__, **tables)), *columns
        )

    return run


def make_spring_classes(*classes):
    """Students and their Spring results, from each class's school, grade, size and number proficient."""
    students, results = [], []
    for school_id, grade, size, n_proficient in classes:
        for no in range(size):
            students.append(
                student(
                    f"{school_id}{grade}-{no}", school_id=school_id, grade_level=grade
                )
            )
            results.append(
                result(
                    students[-1]["student_id"],
                    "W3",
                    10.0 * no,
                    HIGH if no < n_proficient else LOW,
                )
            )
    return dict(students=students, assessment_results=results)


def test_a_lone_small_grade_takes_the_smallest_other_grade_with_it(answer):
    one_small = [("A", 1, 9, 1), ("A", 2, 10, 5), ("A", 3, 10, 2)]
    tables = make_spring_classes(
        *one_small, ("B", 1, 5, 1), ("B", 2, 5, 1), ("B", 3, 10, 3)
    )
    columns = "school_id", "grade_level", "suppression", "n", "pct_proficient"
    assert answer(privacy.min_cell_report, *columns, **tables) == [
        ("A", 1, "small", None, None),
        ("A", 2, "complement", None, None),
        ("A", 3, "none", 10, 20.0),
        ("A", None, "none", 29, pytest.approx(800 / 29)),
        ("B", 1, "small", None, None),
        ("B", 2, "small", None, None),
        ("B", 3, "none", 10, 30.0),
        ("B", None, "none", 20, 25.0),
    ]


def test_staff_see_only_what_a_current_grant_covers(answer):
    grants = [
        dict(staff_id=1, staff_role="teacher", school_id="A", grade_level=1),
        dict(staff_id=1, staff_role="principal", school_id="A"),
        dict(
            staff_id=2,
            staff_role="district_admin",
            district_id="E",
            valid_from=day("2025-06-01"),
        ),
        dict(
            staff_id=3,
            staff_role="analyst",
            district_id="D",
            school_id="A",
            grade_level=1,
        ),
        dict(staff_id=4, staff_role="teacher", school_id="A"),
        dict(
            staff_id=5,
            staff_role="principal",
            school_id="A",
            valid_to=day("2025-06-01"),
        ),
        dict(
            staff_id=6,
            staff_role="principal",
            school_id="A",
            valid_from=day("2025-06-02"),
        ),
    ]
    tables = make_spring_classes(("A", 1, 2, 1), ("A", 2, 1, 0), ("B", 1, 1, 0)) | dict(
        schools=[school("A"), school("B", district_id="E")],
        staff_grants=[
            dict(grant_id=no, valid_from=day("2024-01-01")) | grant
            for no, grant in enumerate(grants)
        ],
    )
    seen = answer(
        privacy.roster_by_grant, "staff_id", "student_id", "grant_id", **tables
    )
    assert seen == [(1, "A1-1", 0), (1, "A2-0", 1), (2, "B1-0", 2)]


def test_children_add_up_to_parents_and_shares_to_one(spark, data_dir):
    rollup = dashboard.dash_drill_rollup(spark, data_dir).cache()
    for child, parent, key in [
        ("grade", "school", ["school_name"]),
        ("school", "district", []),
    ]:
        key += ["district_name", "subject_id"]
        children, parents = (
            rollup.filter(col("drill_level") == level) for level in (child, parent)
        )
        assert collect_sorted_rows(
            children.groupBy(key).sum("n")
        ) == collect_sorted_rows(parents, *key, "n")
    bars = dashboard.dash_mix_share(spark, data_dir).groupBy(
        "district_name", "subject_id", "window_label"
    )
    assert {round(total, 12) for *_, total in bars.sum("share").collect()} == {1}


def test_the_unfiltered_slice_is_the_headline(spark, data_dir):
    headline = dashboard.dash_kpis(spark, data_dir)
    unfiltered = dashboard.dash_slice(spark, data_dir).filter(
        "district_name IS NULL AND subject_id IS NULL"
    )
    assert collect_sorted_rows(unfiltered, *headline.columns) == collect_sorted_rows(
        headline
    )


def test_bands_start_at_their_cut_points(answer):
    results = [
        result("1", "W1", 1.0, rank, benchmark_category="On Watch")
        for rank in (9, 10, 24, 25, 40, None)
    ]
    columns = "percentile_rank", "computed_category", "agrees"
    assert answer(warehouse.percentile_band, *columns, assessment_results=results) == [
        (9, "Urgent Intervention", False),
        (10, "Intervention", False),
        (24, "Intervention", False),
        (25, "On Watch", True),
        (40, "At/Above Benchmark", False),
        (None, None, None),
    ]


def test_each_listing_names_its_own_faults(answer):
    copied = result("1", "W1", 1500.0, 99, result_id="copied")
    faulty = [
        result(None, "w3", -0.1, result_id="low"),
        result("9", "W1", None, 100, result_id="high", benchmark_category=""),
    ]
    students = [
        student("1"),
        student(
            "1", school_id="Z", grade_level=9, updated_at=parse_timestamp("2024-09-01")
        ),
    ]
    tables = dict(students=students, assessment_results=[copied, copied, *faulty])
    assert answer(quality.dq_unique, **tables) == [
        ("result_grain", "1|RDG|2024-2025|W1", 2, 1),
        ("result_id", "copied", 2, 1),
        ("student_id", "1", 2, 2),
    ]
    missing = answer(quality.dq_not_null, "column_name", "record_id", **tables)
    assert missing == [("scaled_score", "high"), ("student_id", "low")]
    assert answer(
        quality.dq_accepted_values, "bad_value", "first_record_id", **tables
    ) == [("", "high"), ("9", "1")]
    out_of_range = answer(quality.dq_accepted_range, "bad_value", "side", **tables)
    assert out_of_range == [(-0.1, "below"), (9, "above"), (100, "above")]
    assert answer(quality.dq_relationships, "missing_key", "n_rows", **tables) == [
        ("9", 1),
        ("Z", 1),
        ("w3", 1),
    ]
    assert answer(quality.duplicate_enrollments, **tables) == [
        ("1", 2, 2, "Z", parse_timestamp("2024-09-01"), ["A"], "school")
    ]


def test_a_repeated_lookup_id_shows_in_the_declared_checks(answer):
    tables = dict(
        students=[student("1")],
        assessment_results=[result("1", "W1")],
        subjects=2 * LOOKUPS["subjects"],
    )
    failed = [row[:3] for row in answer(quality.dq_suite, **tables) if not row[-1]]
    assert failed == [
        ("unique", "fct_assessment_results", "result_id"),
        ("unique", "stg_assessments", "result_id"),
    ]


def test_every_result_is_lost_at_one_step_or_reported(answer):
    lost = [
        result("1", "W1", school_year="2024-25"),
        result("nobody", "W1"),
        result("2", None),
        result("1", None),
    ]
    results = [*lost, *(result("1", window_id) for window_id in ("W1", "W3", "W4"))]
    tables = dict(
        students=[student("1"), student("2", school_id="Z")], assessment_results=results
    )
    assert answer(quality.report_reconciliation, **tables) == [
        ("RDG", 7, 1, 1, 1, 1, 3, 2, 1)
    ]


def test_lags_count_from_the_first_delivery(answer):
    results = [
        result("1", "W1", loaded_at=parse_timestamp(f"2025-01-{1 + lag:02}"))
        for lag in (*range(9), 20)
    ]
    results += [
        results[0] | dict(loaded_at=parse_timestamp("2025-06-01")),
        result("1", "W1", tested_at=None),
    ]
    assert answer(quality.late_arrivals, assessment_results=results) == [
        ("A", "W1", 11, 1, 2, 8, 20)
    ]


def test_results_follow_a_student_through_a_transfer_and_a_withdrawal(answer):
    changes = [enrollment_change(one, "2024-08-15", "enroll") for one in "12"]
    changes += [
        enrollment_change("1", "2025-01-22", school_id="B"),
        enrollment_change("1", "2025-03-01", "withdraw"),
    ]
    days = {"W1": "2024-09-24", "W2": "2025-01-22", "W3": "2025-05-13"}
    results = [
        result(
            "1",
            window,
            400.0,
            LOW,
            result_id=window,
            tested_at=parse_timestamp(days[window]),
        )
        for window in days
    ]
    tables = dict(
        enrollment_changes=changes,
        assessment_results=results,
        schools=[school("A"), school("B")],
    )
    located = answer(
        enrollment.results_as_of, "result_id", "status", "school_id", **tables
    )
    assert located == [
        ("W1", "enrolled", "A"),
        ("W2", "enrolled", "B"),
        ("W3", "withdrawn", None),
    ]
    assert answer(enrollment.proficiency_as_of, **tables) == [
        ("A", 3, "RDG", "W1", 1, 0.0, 100.0, 400.0),
        ("B", 3, "RDG", "W2", 1, 0.0, 100.0, 400.0),
    ]
    assert [
        row
        for row in answer(enrollment.participation_rates, **tables)
        if row[1] == "RDG"
    ] == [
        ("A", "RDG", "W1", 2, 1, 1, 50.0),
        ("A", "RDG", "W2", 1, 0, 1, 0.0),
        ("A", "RDG", "W3", 1, 0, 1, 0.0),
        ("B", "RDG", "W2", 1, 1, 0, 100.0),
    ]
    assert answer(enrollment.transfer_flows, **tables) == [("A", "B", 1, 1, 0, True)]


def test_a_student_followed_across_years(answer):
    history = [result("1", "W3", 400.0, LOW, school_year="2023-2024")]
    results = [
        result("1", "W1", 390.0, LOW),
        result("1", "W2", 395.0, 15),
        result("1", "W3", 450.5, HIGH),
    ]
    tables = dict(
        assessment_history=history,
        assessment_results=[*results, result("2", "W1", percentile_rank=LOW)],
    )
    assert answer(insights.persistent_risk, **tables) == [
        ("1", "RDG", 6, 8, 3, 390.0, False)
    ]
    assert answer(insights.year_over_year, **tables) == [
        ("2024-2025", "A", "RDG", 1, 50.5, 0.0, 100.0, 1, -10.0)
    ]
    assert answer(
        insights.band_transitions,
        "from_window",
        "to_window",
        "to_band",
        "share",
        **tables,
    ) == [
        ("W1", "W2", "Intervention", 0.5),
        ("W1", "W2", "Not Tested", 0.5),
        ("W1", "W3", "At/Above Benchmark", 0.5),
        ("W1", "W3", "Not Tested", 0.5),
        ("W2", "W3", "At/Above Benchmark", 1.0),
    ]


def test_ties_share_a_rank_and_a_growth_percentile(answer):
    springs = {"1": 130.0, "2": 130.0, "3": 110.0, "4": 100.0}
    results = [
        *(result(one, "W1", 100.0) for one in "12345"),
        *(result(one, "W3", springs[one]) for one in springs),
    ]
    tables = dict(
        students=[student(one) for one in "12345"], assessment_results=results
    )
    ranks = answer(
        insights.student_drill, "student_id", "spring_rank", "n_ranked", **tables
    )
    assert ranks == [("1", 1, 4), ("2", 1, 4), ("3", 3, 4), ("4", 4, 4), ("5", None, 4)]
    percentiles = answer(
        insights.growth_percentiles, "student_id", "growth_percentile", **tables
    )
    assert percentiles == [("1", 75.0), ("2", 75.0), ("3", 37.5), ("4", 12.5)]


def test_schools_rank_by_share_and_gaps_leave_out_unknown_flags(answer):
    tables = make_spring_classes(
        ("A", 1, 10, 5), ("B", 1, 20, 10), ("C", 1, 10, 1), ("D", 1, 9, 9)
    )
    tables["schools"] = [
        school("A"),
        school("B"),
        school("C", district_id="E"),
        school("D"),
    ]
    ranks = answer(
        insights.school_rankings,
        "school_id",
        "median_score",
        "overall_rank",
        "district_rank",
        **tables,
    )
    assert ranks == [("A", 45.0, 1, 1), ("B", 95.0, 1, 1), ("C", 45.0, 3, 1)]

    tables = make_spring_classes(("A", 1, 6, 3))
    for one, flag in zip(
        tables["students"], [None, False, True, True, True, True], strict=True
    ):
        one["ell_flag"] = flag
    gaps = answer(insights.subgroup_gaps, "subgroup", "n_in", "n_out", "gap", **tables)
    assert gaps == [("ell", 4, 1, 75.0), ("frl", 0, 6, None), ("iep", 0, 6, None)]
