import hmac
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from chalkline import rules
from chalkline.privacy import erasure, pseudonyms, queries, sql
from chalkline.privacy.linked_reports import build_linked_reports
from chalkline.sources.store import Store
from chalkline.sources.tables import read_table
from chalkline.warehouse.sql import PROFICIENT, WAREHOUSE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    enrollment_change,
    correction,
    query_duckdb,
    parametrize_queries,
    frame,
    result,
    collect_sorted_rows,
    student,
    write_tables,
)

# Dummy secret, used only in tests.
SECRET = "not a real secret, only a test"


@parametrize_queries(
    {
        queries.min_cell_report: sql.GRADE_REPORT,
        queries.roster_by_grant: sql.VISIBLE_AT_RISK_STUDENTS,
        queries.student_erasure: sql.ERASURE_AUDIT,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_research_extract_uses_hmac_tokens_and_counts_suppressed_students(
    spark, data_dir, tmp_path
):
    extract_df = queries.deidentified_export(
        spark, data_dir, secret=SECRET, target=str(tmp_path)
    )
    identified_rows = query_duckdb(data_dir, sql.IDENTIFIED_RESEARCH_EXTRACT).fetchall()
    tokens = {
        row[0]: hmac.new(SECRET.encode(), row[0].encode(), "sha256").hexdigest()
        for row in identified_rows
    }
    assert_same_rows(
        extract_df.collect(),
        [(tokens[student_id], *rest) for student_id, *rest in identified_rows],
    )

    tested = query_duckdb(
        data_dir, WAREHOUSE + "FROM roster SEMI JOIN standing USING (student_id)"
    ).fetchall()
    assert collect_sorted_rows(
        Store(spark, str(tmp_path)).read(pseudonyms.SUMMARY_TABLE)
    ) == [(len(tokens), len(tested) - len(tokens))]


def test_hmac_key_does_not_leak_into_query_plans(spark, capsys):
    for secret in (SECRET.encode() * 3, SECRET.encode()):
        tokens_df = frame(spark, [("S1",)], "id string").select(
            pseudonyms.pseudonymize(spark, "id", secret)
        )
        assert collect_sorted_rows(tokens_df) == [
            (hmac.new(secret, b"S1", "sha256").hexdigest(),)
        ]
    tokens_df.explain(extended=True)
    assert (
        bytes(byte ^ 0x36 for byte in secret).hex()
        not in capsys.readouterr().out.lower()
    )
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonyms.pseudonymize(spark, "id", b"short")


def get_report_cells(school_id, grade, *flags):
    """Return every report cell that includes a student with this school, grade and subgroup flags."""
    grade = "K" if grade == 0 else str(grade) if grade in rules.GRADES else "other"
    subgroups = [
        name if flag else f"not_{name}"
        for name, flag in zip(rules.SUBGROUP_FLAGS, flags, strict=True)
    ]
    return product([None, school_id], ["all", grade], ["all", *subgroups])


def small_groups(cell_sizes):
    """Return each small cell, plus unions of small cells across grades or schools still below the minimum size."""
    small_cells = [
        cell for cell, size in cell_sizes.items() if size < rules.MIN_GROUP_SIZE
    ]
    cells_by_margin = defaultdict(list)
    for school_id, grade, subgroup in small_cells:
        if grade != "all":
            cells_by_margin["grades of", school_id, subgroup].append(
                (school_id, grade, subgroup)
            )
        if school_id is not None:
            cells_by_margin["schools in", grade, subgroup].append(
                (school_id, grade, subgroup)
            )
    small_unions = [
        cells
        for cells in cells_by_margin.values()
        if sum(map(cell_sizes.get, cells)) < rules.MIN_GROUP_SIZE
    ]
    return [[cell] for cell in small_cells] + small_unions


def find_zero_sum_rows(rows):
    """Return the indices of rows that sum to zero under positive weights, if any, using Lawson-Hanson NNLS."""
    matrix = np.vstack([rows.T, np.ones(len(rows))])
    target = np.append(np.zeros(rows.shape[1]), 1)
    weights = np.zeros(len(rows))
    while (
        len(rows)
        and (neg_gradient := matrix.T @ (target - matrix @ weights)).max() > 1e-10
    ):
        passive_set = (weights > 0) | (np.arange(len(rows)) == neg_gradient.argmax())
        while True:
            candidate = np.zeros(len(rows))
            candidate[passive_set] = np.linalg.lstsq(matrix[:, passive_set], target)[0]
            if not (infeasible := candidate < 0).any():
                break
            weights += (
                weights[infeasible] / (weights - candidate)[infeasible]
            ).min() * (candidate - weights)
            passive_set &= weights > 1e-12
        weights = candidate
    return (
        np.flatnonzero(weights > 1e-9)
        if np.linalg.norm(target - matrix @ weights) < 1e-7
        else []
    )


def run_reconstruction_attack(students, reports_df):
    """Try to reconstruct small groups from published cells, assuming the attacker knows which cells are empty.

    The attack also uses the bounds 0 <= n_proficient <= n on each cell: if the published values force a sum of
    slacks (distances from a bound) to zero, every slack in that sum is zero.

    Returns the groups that can be reconstructed and the unnecessary complementary suppressions.
    """
    students_by_report = defaultdict(list)
    cells_by_report = defaultdict(dict)
    for district_id, subject_id, *profile, is_proficient in students:
        students_by_report[district_id, subject_id].append(
            (profile, bool(is_proficient))
        )
    for row in reports_df.collect():
        cells_by_report[row.district_id, row.subject_id][
            row.school_id, row.grade, row.subgroup
        ] = row
    exposed, over_suppressed = [], []
    for report_key, members in students_by_report.items():
        cell_sizes = Counter(
            cell for profile, _ in members for cell in get_report_cells(*profile)
        )
        n_proficient = Counter(
            cell
            for profile, is_proficient in members
            if is_proficient
            for cell in get_report_cells(*profile)
        )
        cells = cells_by_report[report_key]
        assert cells.keys() == cell_sizes.keys()
        for cell, row in cells.items():
            expected = (cell_sizes[cell], 100 * n_proficient[cell] / cell_sizes[cell])
            assert (row.n, row.pct_proficient) == (
                expected if row.suppression == "none" else (None, None)
            )

        school_grades = {tuple(profile[:2]) for profile, _ in members}
        profiles = [
            (*group, *flags)
            for group in school_grades
            for flags in product([False, True], repeat=3)
        ]
        equations = defaultdict(lambda size=len(profiles): np.zeros(size))
        for i, profile in enumerate(profiles):
            for cell in get_report_cells(*profile):
                equations[cell][i] = 1
        known_equations = [
            row
            for cell, row in equations.items()
            if cell not in cells or cells[cell].suppression == "none"
        ]
        _, singular_values, right_vectors = np.linalg.svd(
            [np.zeros(len(profiles)), *known_equations]
        )
        null_space = right_vectors[(singular_values > 1e-8).sum() :].T
        sensitive_groups = small_groups(cell_sizes)
        projections = (
            np.reshape(
                [sum(equations[cell] for cell in group) for group in sensitive_groups],
                (-1, len(profiles)),
            )
            @ null_space
        )
        exposed += [
            (*report_key, group)
            for group, row in zip(sensitive_groups, projections, strict=True)
            if np.linalg.norm(row) < 1e-6
        ]
        cells_at_bound = [
            cell for cell in cells if n_proficient[cell] in (0, cell_sizes[cell])
        ]
        slack = [
            (-1 if n_proficient[cell] else 1) * equations[cell] @ null_space
            for cell in cells_at_bound
        ]
        slack = np.reshape(slack, (len(cells_at_bound), null_space.shape[1]))
        exposed += [
            (*report_key, [cells_at_bound[i]]) for i in find_zero_sum_rows(slack)
        ]
        for cell in (
            cell for cell, row in cells.items() if row.suppression == "complement"
        ):
            constraint = equations[cell] @ null_space
            residuals, slack_residuals = (
                rows
                - np.outer(rows @ constraint, constraint)
                / max(constraint @ constraint, 1e-12)
                for rows in (projections, slack)
            )
            if (np.linalg.norm(residuals, axis=1) > 1e-6).all() and not len(
                find_zero_sum_rows(slack_residuals)
            ):
                over_suppressed.append((*report_key, *cell))
    return exposed, over_suppressed


def make_results_df(spark, students):
    return frame(
        spark,
        [(*row[:-1], rules.PROFICIENT if row[-1] else None) for row in students],
        "district_id string, subject_id string, school_id string, grade_level int, "
        "ell_flag boolean, iep_flag boolean, frl_flag boolean, benchmark_category string",
    )


@pytest.mark.parametrize(
    "data_dir", ["odd_dir", "medium_dir", "large_dir"], indirect=True
)
def test_suppression_prevents_reconstruction_without_over_suppressing(
    spark, data_dir, tmp_path
):
    students_sql = f"""{WAREHOUSE}
        SELECT district_id, subject_id, school_id, grade_level, ell_flag, iep_flag, frl_flag, {PROFICIENT}
        FROM standing JOIN roster USING (student_id) JOIN schools USING (school_id) WHERE window_id = 'W3'"""
    reports_df = queries.linked_report_suppression(
        spark, data_dir, target=str(tmp_path)
    )
    assert run_reconstruction_attack(
        query_duckdb(data_dir, students_sql).fetchall(), reports_df
    ) == ([], [])
    public_df = Store(spark, str(tmp_path)).read("public_reports")
    assert min(collect_sorted_rows(public_df, "n")) >= (rules.MIN_GROUP_SIZE,)


def test_all_proficient_remainder_of_ten_is_not_disclosed(spark):
    counts_by_school = {"A": (15, 21), "B": (25, 40), "C": (4, 4), "D": (6, 6)}
    students = [
        ("D", "RDG", school_id, 3, False, False, False, i < n_proficient)
        for school_id, (n_proficient, n) in counts_by_school.items()
        for i in range(n)
    ]
    reports_df = build_linked_reports(make_results_df(spark, students)).cache()
    assert set(collect_sorted_rows(reports_df, "school_id", "n")) == {
        ("A", 21),
        ("B", 40),
        ("C", None),
        ("D", None),
        (None, None),
    }
    assert run_reconstruction_attack(students, reports_df) == ([], [])


def random_district(n_schools):
    rng = np.random.default_rng(n_schools)
    return [
        (
            "D",
            "RDG",
            f"S{i}",
            int(grade),
            *map(bool, rng.random(4) < [0.15, 0.15, 0.5, 0.6]),
        )
        for i in range(n_schools)
        for grade in rng.choice(
            [1, 2, 3, 8, 99], rng.integers(5, 300), p=[0.33, 0.33, 0.33, 2e-4, 98e-4]
        )
    ]


@pytest.mark.parametrize("n_schools", [5, 21, 40])
def test_privacy_guarantee_and_output_are_independent_of_leaf_size(spark, n_schools):
    students = random_district(n_schools)
    single_leaf_df, multi_leaf_df = (
        build_linked_reports(make_results_df(spark, students), leaf_size=size).cache()
        for size in (40, 2)
    )
    assert collect_sorted_rows(multi_leaf_df) == collect_sorted_rows(single_leaf_df)
    assert run_reconstruction_attack(students, multi_leaf_df) == ([], [])


def test_output_for_500_schools_is_independent_of_leaf_size(spark):
    results_df = make_results_df(spark, random_district(500))
    assert collect_sorted_rows(build_linked_reports(results_df)) == collect_sorted_rows(
        build_linked_reports(results_df, leaf_size=40)
    )


def read_stored_values(directory):
    tables = (pq.ParquetFile(path).read() for path in directory.rglob("*.parquet"))
    return {
        value for table in tables for row in table.to_pylist() for value in row.values()
    }


@pytest.fixture
def with_a_leaver(tmp_path):
    changes = [
        enrollment_change(student_id, "2025-01-01", "withdraw")
        for student_id in ("left", "returned")
    ]
    changes += [
        enrollment_change("returned", "2025-02-01"),
        enrollment_change("later", "2025-06-01", "withdraw"),
    ]
    results = [
        result("left", "W1", result_id="theirs"),
        result(None, "W1", result_id="theirs"),
        result(None, "W1"),
    ]
    return write_tables(
        tmp_path / "raw",
        students=[
            student(student_id) for student_id in ("left", "left", "returned", "later")
        ],
        enrollment_changes=changes,
        assessment_results=results,
        result_corrections=[correction("theirs", "2025-02-01", "void")],
    )


def test_erasure_is_complete_and_idempotent(spark, with_a_leaver, tmp_path):
    audit_df = queries.student_erasure(
        spark, with_a_leaver, target=str(tmp_path / "store")
    )
    assert collect_sorted_rows(audit_df) == [
        ("assessment_history", 0, 0, 0, 0, 0),
        ("assessment_results", 3, 2, 1, 1, 0),
        ("enrollment_changes", 4, 1, 3, 1, 2),
        ("result_corrections", 1, 1, 0, 0, 0),
        ("students", 4, 2, 2, 1, 2),
    ]
    assert not {"left", "theirs"} & read_stored_values(tmp_path / "store")
    rerun_audit_df = queries.student_erasure(
        spark, with_a_leaver, target=str(tmp_path / "store")
    )
    assert set(collect_sorted_rows(rerun_audit_df, "n_erased")) == {(0,)}


def test_erasure_reports_previous_run_directories_without_deleting_them(
    spark, with_a_leaver, store
):
    store.publish(
        store.draft_all(
            {
                name: read_table(spark, with_a_leaver, name)
                for name in erasure.PROTECTED_TABLES
            }
        )
    )
    previous_roster_df = store.read("students")
    for _ in range(2):
        with pytest.raises(erasure.IncompleteErasureError) as exc_info:
            queries.student_erasure(spark, with_a_leaver, target=store.root)
        assert len(exc_info.value.folders) == 4
    published_store = Store(spark, store.root)
    assert (previous_roster_df.count(), published_store.read("students").count()) == (
        4,
        2,
    )
    assert ("students", 2) in collect_sorted_rows(
        published_store.read(erasure.ERASURE_AUDIT_TABLE), "table_name", "n_erased"
    )
