"""Test the streaming jobs with out-of-order input, restarts and a micro-batch replay after a crash.

Each job's final stored output is compared with a batch computation in plain Python.
"""

import datetime
import random
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chalkline import rules
from chalkline.enrollment.timeline import STATE_COLUMNS
from chalkline.sources.store import Store
from chalkline.sources.tables import read_parquet_stream, read_table, read_tables
from chalkline.streaming import alerts, corrections, fact, monitor, proficiency, roster
from chalkline.warehouse.sql import WAREHOUSE, fact_query
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    enrollment_change,
    correction,
    parse_timestamp,
    result,
)

TABLES = generate_edge_case_tables()
RESULTS = TABLES["assessment_results"]


class CrashingStore(Store):
    """A store that raises right after publishing a batch, before Spark can commit it to the checkpoint."""

    def publish(self, staged_tables, **notes):
        super().publish(staged_tables, **notes)
        raise ConnectionError("power cut")


@pytest.fixture
def run_stream(spark, tmp_path):
    def run(start, *feeds):
        shuffled = {
            name: random.Random(1).sample(TABLES[name], len(TABLES[name]))
            for name in feeds
        }
        root = str(tmp_path / "store")

        def write_and_process_batch(row_slice, store):
            for name, rows in shuffled.items():
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(name, rows[row_slice]),
                    tmp_path / name / f"{row_slice.start}.parquet",
                )
            start(
                *(
                    read_parquet_stream(spark, str(tmp_path / name), name)
                    for name in feeds
                ),
                store,
            ).awaitTermination()

        write_and_process_batch(slice(3, None, 2), Store(spark, root))
        with pytest.raises(StreamingQueryException, match="power cut"):
            write_and_process_batch(slice(4, None, 2), CrashingStore(spark, root))
        write_and_process_batch(slice(0, 3), Store(spark, root))
        return Store(spark, root)

    return run


def get_fields(row, *columns):
    return tuple(row[column] for column in columns)


def group_by_key(rows, *key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[get_fields(row, *key_cols)].append(row)
    return groups


def get_latest_per_key(rows, key_cols, order_cols):
    return [
        max(group, key=lambda row: get_fields(row, *order_cols))
        for group in group_by_key(rows, *key_cols).values()
    ]


def has_valid_score(row):
    return row["scaled_score"] is not None and 0 <= row["scaled_score"] <= 1500


def is_at_risk(row):
    return row["benchmark_category"] in rules.AT_RISK_CATEGORIES


def test_fact_ingests_each_delivery_exactly_once(spark, odd_dir, run_stream):
    lookups = read_tables(spark, odd_dir, "students", "benchmark_windows")
    store = run_stream(
        lambda stream_df, store: fact.ingest_results(stream_df, *lookups, store),
        "assessment_results",
    )
    statement = WAREHOUSE + fact_query(
        "(SELECT DISTINCT * FROM assessment_results)", also="loaded_at"
    )
    assert_matches_sql(store.read(fact.DELIVERIES_TABLE), odd_dir, statement)


def test_proficiency_retracts_superseded_results(run_stream):
    store = run_stream(proficiency.track_proficiency, "assessment_results")
    latest_rows = get_latest_per_key(RESULTS, ["result_id"], ["loaded_at"])
    expected = [
        (
            *key,
            len(rows),
            100.0 * mean(row["benchmark_category"] == rules.PROFICIENT for row in rows),
            100.0 * mean(map(is_at_risk, rows)),
            (
                mean(scores)
                if (
                    scores := [
                        row["scaled_score"] for row in rows if has_valid_score(row)
                    ]
                )
                else None
            ),
        )
        for key, rows in group_by_key(
            latest_rows, "test_school_id", "school_year", "subject_id", "window_id"
        ).items()
    ]
    assert_same_rows(proficiency.live_proficiency(store).collect(), expected)


def test_quality_violations_are_counted_by_day_and_school(spark, odd_dir, run_stream):
    students_df = read_table(spark, odd_dir, "students")
    store = run_stream(
        lambda stream_df, store: monitor.monitor_feed(stream_df, students_df, store),
        "assessment_results",
    )
    known_student_ids = {row["student_id"] for row in TABLES["students"]}

    def get_violation_flags(row):
        has_valid_category = row["benchmark_category"] in rules.CATEGORIES
        return (
            not has_valid_score(row),
            not has_valid_category,
            row["student_id"] not in known_student_ids,
        )

    dated_rows = [row | {"day": row["loaded_at"].date()} for row in RESULTS]
    expected = []
    for key, rows in group_by_key(dated_rows, "day", "test_school_id").items():
        violations = list(map(get_violation_flags, rows))
        n = len(rows)
        n_invalid = sum(map(any, violations))
        expected.append(
            (
                *key,
                n,
                *map(sum, zip(*violations, strict=True)),
                n_invalid,
                n >= 20 and 10 * n_invalid > n,
            )
        )
    assert_same_rows(store.read(monitor.DAILY_COUNTS_TABLE).collect(), expected)


def test_alerts_use_latest_result_per_window(run_stream):
    store = run_stream(alerts.raise_risk_alerts, "assessment_results")
    valid_rows = [
        row
        for row in RESULTS
        if row["school_year"] == rules.SCHOOL_YEAR
        and row["window_id"] in rules.MAIN_WINDOWS
        and row["benchmark_category"] in rules.CATEGORIES
        and None not in get_fields(row, "student_id", "subject_id")
    ]
    expected = []
    for key, rows in group_by_key(valid_rows, "student_id", "subject_id").items():
        latest_rows = get_latest_per_key(
            rows, ["window_id"], ["loaded_at", "result_id"]
        )
        for prev, curr in pairwise(
            sorted(latest_rows, key=lambda row: row["window_id"])
        ):
            if is_at_risk(prev) != is_at_risk(curr):
                alert = (curr["window_id"], "entered" if is_at_risk(curr) else "left")
                details = get_fields(
                    curr, "result_id", "benchmark_category"
                ) + get_fields(prev, "window_id", "benchmark_category")
                expected.append(key + alert + details)
    assert_same_rows(store.read(alerts.ALERTS_TABLE).collect(), expected)


def test_roster_uses_latest_change_by_effective_date(run_stream):
    store = run_stream(roster.maintain_roster, "enrollment_changes")
    order_cols = ["effective_date", "change_id"]
    latest_changes = get_latest_per_key(
        TABLES["enrollment_changes"], ["student_id"], order_cols
    )
    expected = [
        get_fields(row, "student_id", *STATE_COLUMNS, *order_cols)
        for row in latest_changes
        if row["change_type"] != "withdraw"
    ]
    assert_same_rows(store.read(roster.ROSTER_TABLE).collect(), expected)


def test_corrections_join_deliveries_regardless_of_arrival_order(run_stream):
    store = run_stream(
        corrections.match_corrections, "result_corrections", "assessment_results"
    )
    deliveries = group_by_key(RESULTS, "result_id")
    expected = set()
    for correction_row in TABLES["result_corrections"]:
        earliest, latest = (
            correction_row["received_at"] + datetime.timedelta(days)
            for days in (-30, 7)
        )
        matches = [
            row
            for row in deliveries[correction_row["result_id"],]
            if earliest <= row["loaded_at"] <= latest
        ]
        for delivery in matches or [defaultdict(lambda: None)]:
            categories = {
                delivery["benchmark_category"],
                correction_row.get("benchmark_category"),
            }
            changed = None if None in categories else len(categories) == 2
            scores = delivery["scaled_score"], correction_row.get("scaled_score")
            audit_key = correction_row["correction_id"], delivery["loaded_at"]
            expected.add(
                (
                    *audit_key,
                    *get_fields(correction_row, "result_id", "change_type"),
                    *scores,
                    changed,
                )
            )
    assert_same_rows(corrections.correction_audit(store).collect(), expected)


def test_stream_restart_fails_when_checkpoint_is_missing(spark, store, tmp_path):
    store.publish({}, proficiency_batch=0)
    with pytest.raises(ValueError, match="would count its input again"):
        proficiency.track_proficiency(
            read_parquet_stream(spark, str(tmp_path), "assessment_results"), store
        )


def count_rows_per_file(store_dir):
    return {
        path: pq.read_metadata(path).num_rows
        for path in store_dir.glob("[!_]*/**/part-*.parquet")
    }


def make_change_batch(n_students, batch_id):
    day = f"2025-01-{batch_id + 1:02}"
    student_ids = [str(i) for i in range(n_students)]
    return {
        "enrollment_changes": [
            enrollment_change(student_id, day, ("update", "withdraw")[batch_id % 2])
            for student_id in student_ids
        ],
        "assessment_results": [
            result(
                student_id,
                window_id,
                1.0,
                rank,
                result_id=student_id + window_id,
                test_school_id=student_id,
                loaded_at=parse_timestamp(day),
            )
            for student_id in student_ids
            for window_id, rank in [("W1", 50), ("W2", (5, 50)[batch_id % 2])]
        ],
        "result_corrections": [
            correction(f"{student_id}W1", day)
            for student_id in student_ids
            if batch_id == 0
        ],
    }


@pytest.mark.parametrize(
    ("start", "feeds", "table", "n_rows"),
    [
        (
            roster.maintain_roster,
            ["enrollment_changes"],
            roster.ROSTER_TABLE,
            20_000 - 40,
        ),
        (
            alerts.raise_risk_alerts,
            ["assessment_results"],
            alerts.ALERTS_TABLE,
            20_000 - 40,
        ),
        (
            proficiency.track_proficiency,
            ["assessment_results"],
            proficiency.PROFICIENCY_TABLE,
            40_000,
        ),
        (
            corrections.match_corrections,
            ["result_corrections", "assessment_results"],
            corrections.AUDIT_TABLE,
            20_040,
        ),
    ],
    ids=["roster", "alerts", "proficiency", "corrections"],
)
def test_small_batch_has_bounded_write_amplification(
    spark, store, tmp_path, start, feeds, table, n_rows
):
    for batch_id, n_students in enumerate([20_000, 40]):
        existing_files, changes = count_rows_per_file(
            tmp_path / "store"
        ), make_change_batch(n_students, batch_id)
        for name in feeds:
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, changes[name]),
                tmp_path / name / f"{batch_id}.parquet",
            )
        start(
            *(read_parquet_stream(spark, str(tmp_path / name), name) for name in feeds),
            store,
        ).awaitTermination()
    assert (
        40
        <= sum(
            n
            for path, n in count_rows_per_file(tmp_path / "store").items()
            if path not in existing_files
        )
        <= 4 * 40
    )
    assert store.read(table).count() == n_rows
