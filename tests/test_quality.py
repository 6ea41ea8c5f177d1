import math
from collections import Counter, defaultdict

import pytest

from chalkline.quality import checks, queries, sql
from chalkline.quality.findings import profile_columns
from chalkline.quality.quarantine import split_results, split_students
from chalkline.quality.reconciliation import diff_reports
from chalkline.sources.tables import ParquetSources
from chalkline.warehouse.sql import WAREHOUSE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    parametrize_queries,
    frame,
    parse_timestamp,
    make_raw_df,
    collect_sorted_rows,
    school,
    student,
)


@parametrize_queries(
    {
        queries.dq_suite: sql.DECLARED_CHECKS,
        queries.dq_gate: sql.GATE_CHECKS,
        queries.dq_unique: sql.DUPLICATE_KEYS,
        queries.dq_not_null: sql.MISSING_VALUES,
        queries.dq_accepted_values: sql.UNACCEPTED_VALUES,
        queries.dq_accepted_range: sql.OUT_OF_RANGE,
        queries.dq_relationships: sql.ORPHAN_KEYS,
        queries.duplicate_enrollments: sql.CONFLICTING_ENROLLMENTS,
        queries.result_quarantine: sql.REJECTED_RESULTS,
        queries.report_reconciliation: sql.RESULT_RECONCILIATION,
        queries.report_parity: sql.CONVENTION_DIFFERENCES,
        queries.late_arrivals: sql.ARRIVAL_LAGS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


ALL_CHECK_TYPES = [
    checks.unique("child", "value"),
    checks.not_null("child", "value"),
    checks.accepted_values("child", "value", [1, 2]),
    checks.accepted_range("child", "value", (2, 3)),
    checks.relationships("child", "value", "parent", parent_column="id"),
]


@pytest.mark.parametrize(
    ("nulls_fail", "expected"), [(False, [1, 2, 1, 3, 4]), (True, [2, 2, 3, 5, 6])]
)
def test_each_check_type_counts_violations(spark, nulls_fail, expected):
    tables = {
        "child": frame(
            spark, [(value,) for value in (1, 1, 1, 2, 3, None, None)], "value int"
        ),
        "parent": frame(spark, [(2,), (2,), (7,), (None,)], "id int"),
    }
    outcome = checks.evaluate_checks(tables, ALL_CHECK_TYPES, nulls_fail)
    assert list(outcome.violations.values()) == expected
    assert outcome.n_rows == {"child": 7}
    with pytest.raises(
        checks.ChecksFailedError,
        match=r"unique\(child.value\).*relationships\(child.value\)",
    ):
        outcome.require_passed()


def test_checks_fail_only_above_violation_threshold():
    outcome = checks.Outcome(
        {ALL_CHECK_TYPES[0]: 3, ALL_CHECK_TYPES[1]: 4}, {"child": 100}
    )
    assert outcome.failed(allowed_pct=3) == [ALL_CHECK_TYPES[1]]


def test_column_profile(spark):
    tables = {
        "full": frame(
            spark,
            [("é😀", 1), ("", 1), (None, None), ("é😀", 2)],
            "text string, number int",
        ),
        "empty": frame(spark, [], "text string"),
    }
    assert collect_sorted_rows(profile_columns(tables)) == [
        ("empty", "text", 0, 0, 0, 0),
        ("full", "number", 4, 1, 2, None),
        ("full", "text", 4, 1, 2, 4),
    ]


def test_split_results_preserves_all_input_rows(spark, odd_dir):
    sources = ParquetSources(spark, odd_dir)
    accepted_df, rejected_df = split_results(sources)
    assert_same_rows(
        accepted_df.collect() + rejected_df.drop("reason").collect(),
        sources["assessment_results"].collect(),
    )
    assert set(
        Counter(
            collect_sorted_rows(accepted_df, "student_id", "subject_id", "window_id")
        ).values()
    ) == {1}


def test_invalid_latest_record_does_not_fall_back_to_older_record(spark):
    later_timestamp = parse_timestamp("2025-01-01")
    students = [
        *[student("copied")] * 3,
        student("moved"),
        student("moved", school_id="gone", updated_at=later_timestamp),
        student("mended", grade_level=99),
        student("mended", updated_at=later_timestamp),
        student("ungraded", grade_level=None),
    ]
    split = split_students(
        make_raw_df(spark, "students", students),
        make_raw_df(spark, "schools", [school()]),
    )
    assert collect_sorted_rows(split.accepted, "student_id") == [
        ("copied",),
        ("mended",),
    ]
    assert collect_sorted_rows(split.rejected, "student_id", "reason") == [
        ("copied", "repeat"),
        ("copied", "repeat"),
        ("mended", "superseded"),
        ("moved", "superseded"),
        ("moved", "unknown_school"),
        ("ungraded", "bad_grade"),
    ]


def test_diff_reports_detects_cells_missing_from_either_side(spark):
    schema = "cell string, n bigint, mean double"
    left_df = frame(
        spark, [("only a", 1, 1.0), (None, 2, None), ("same", 3, None)], schema
    )
    right_df = frame(
        spark, [("only b", 4, 1.0), (None, 2, 5.0), ("same", 3, None)], schema
    )
    assert collect_sorted_rows(
        diff_reports(left_df, right_df, ["cell"], "n", ["mean"])
    ) == [
        ("only a", "n", 1.0, None),
        ("only b", "n", None, 4.0),
        (None, "mean", None, 5.0),
    ]


def test_audit_sample_draws_exact_fraction_of_each_stratum(spark, data_dir):
    population = defaultdict(set)
    samples = defaultdict(list)
    statement = (
        WAREHOUSE
        + "SELECT test_school_id, window_id, result_id, scaled_score FROM last_delivered"
    )
    for row in query_duckdb(data_dir, statement).fetchall():
        population[row[:2]].add(row[2:])
    for row in queries.audit_sample(spark, data_dir).collect():
        stratum_size = len(population[row[:2]])
        assert (row.stratum_size, row.sample_size) == (
            stratum_size,
            math.ceil(stratum_size / 20),
        )
        samples[row[:2]].append(row[4:])
    for stratum, members in population.items():
        assert (
            len(samples[stratum])
            == len(members & set(samples[stratum]))
            == math.ceil(len(members) / 20)
        )
