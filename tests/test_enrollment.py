from chalkline.enrollment import queries, snapshots, sql
from chalkline.enrollment.timeline import build_scd2_versions
from tests.support import (
    assert_matches_sql,
    enrollment_change,
    day,
    parametrize_queries,
    make_raw_df,
    collect_sorted_rows,
    student,
)


@parametrize_queries(
    {
        queries.student_history: sql.STUDENT_VERSIONS,
        queries.student_snapshots: sql.SNAPSHOT_VERSIONS,
        queries.results_as_of: sql.RESULTS_WITH_STATE,
        queries.proficiency_as_of: sql.PROFICIENCY_AS_OF_WINDOW,
        queries.participation_rates: sql.PARTICIPATION,
        queries.transfer_flows: sql.TRANSFERS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_scd2_adds_version_for_reenrollment_but_not_noop_or_superseded_changes(spark):
    changes = [
        enrollment_change("1", "2024-01-01", "enroll"),
        enrollment_change("1", "2024-02-01"),
        enrollment_change("1", "2024-03-01", school_id="mistake"),
        enrollment_change("1", "2024-03-01"),
        enrollment_change("1", "2024-04-01", "withdraw"),
        enrollment_change("1", "2024-04-15", "withdraw"),
        enrollment_change("1", "2024-05-01", "enroll"),
    ]
    history_df = build_scd2_versions(make_raw_df(spark, "enrollment_changes", changes))
    assert collect_sorted_rows(
        history_df, "version_no", "school_id", "valid_from", "valid_to"
    ) == [
        (1, "A", day("2024-01-01"), day("2024-04-01")),
        (2, "A", day("2024-05-01"), None),
    ]


def test_merge_snapshot_is_idempotent(spark, store):
    fall_df = make_raw_df(
        spark, "students", [student("stays"), student("moves"), student("leaves")]
    )
    winter_df = make_raw_df(
        spark, "students", [student("stays"), student("moves", school_id=None)]
    )
    for snapshot_df, snapshot_date in [
        (fall_df, "2024-09-24"),
        (winter_df, "2025-01-22"),
        (winter_df, "2025-01-22"),
    ]:
        snapshots.merge_snapshot(store, snapshot_df, day(snapshot_date))
    assert collect_sorted_rows(
        store.read(snapshots.DIMENSION_TABLE), "student_id", "school_id", "valid_to"
    ) == [
        ("leaves", "A", day("2025-01-22")),
        ("moves", "A", day("2025-01-22")),
        ("moves", None, None),
        ("stays", "A", None),
    ]
