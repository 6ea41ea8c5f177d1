"""Tests for the shuffle volume, storage and memory use of large jobs. All names and results are synthetic."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest
from chalkline.identity.rules_based import near_duplicates
from chalkline.plans import merge
from chalkline.plans.build import draft_layers
from chalkline.plans.consolidation import official_results
from chalkline.quality import checks, suites
from chalkline.quality.quarantine import split_results
from chalkline.quality.suites import evaluate_without_build
from chalkline.sources.csv_files import read_csv, write_csv
from chalkline.sources.store import slice_label
from chalkline.sources.tables import read_parquet_stream
from chalkline.streaming import proficiency
from chalkline.warehouse.models import (
    STUDENT_BUCKETED_TABLES,
    FACT,
    MART_LAYERS,
    Warehouse,
)
from tests.support import (
    configured,
    day,
    get_executed_plan,
    frame,
    parse_timestamp,
    make_raw_df,
    result,
    collect_sorted_rows,
    school,
    student,
    write_tables,
)


def sum_shuffle_metric(df, metric):
    """Execute the DataFrame and sum a metric over the shuffle exchanges in its own plan."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df):
    """Return the number of shuffle records written by the DataFrame's own plan."""
    return sum_shuffle_metric(df, "shuffleRecordsWritten")


@pytest.fixture
def roster(spark):
    students = [
        student(str(i), last_name=f"Tolm{i**3}", birth_date=day("2015-05-05"))
        for i in range(200)
    ]
    return make_raw_df(spark, "students", students)


def test_live_proficiency_uses_no_stateful_operators(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_raw_df(
        spark, "assessment_results", 2 * [result("1", "W1"), result("2", "W1")]
    ).write.parquet(input_dir)
    query = proficiency.track_proficiency(
        read_parquet_stream(spark, input_dir, "assessment_results"), store
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert collect_sorted_rows(proficiency.live_proficiency(store), "n") == [(2,)]


@pytest.fixture
def warehouse(spark, tmp_path):
    students = [student(str(i)) for i in range(500)]
    results = [
        result(str(i), window_id, float(i), 5)
        for i in range(500)
        for window_id in ("W1", "W3")
    ]
    data_dir = write_tables(
        tmp_path / "raw", students=students, assessment_results=results + results[:2]
    )
    return Warehouse.from_parquet(spark, data_dir)


def test_bucketed_results_join_without_shuffle(spark, warehouse):
    expected = collect_sorted_rows(warehouse["rpt_student_growth"])
    warehouse["dim_school"] = warehouse["dim_school"].hint("broadcast")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.keep_by_student(*STUDENT_BUCKETED_TABLES)
        assert count_shuffled_rows(warehouse["rpt_student_growth"]) == 0
        assert not re.search(
            r"Exchange hash.*student_id",
            get_executed_plan(warehouse["rpt_proficiency_trends"]),
        )
    assert collect_sorted_rows(warehouse["rpt_student_growth"]) == expected


def test_bucketing_is_skipped_for_skewed_student_key(spark, warehouse):
    skewed_df = (
        warehouse["assessment_results"]
        .filter("student_id = '1'")
        .crossJoin(spark.range(20_000).select())
    )
    skewed_warehouse = warehouse.with_sources(assessment_results=skewed_df)
    skewed_warehouse.keep_by_student(*STUDENT_BUCKETED_TABLES)
    assert skewed_warehouse.buckets is None


def test_duplicates_are_quarantined_without_shuffling_accepted_results(
    spark, warehouse
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        accepted_df, rejected_df = split_results(warehouse)
        assert count_shuffled_rows(accepted_df) == 0
    assert (accepted_df.count(), collect_sorted_rows(rejected_df, "reason")) == (
        1000,
        [("repeat",)] * 2,
    )


def test_compressed_csv_round_trips(spark, tmp_path):
    df = frame(
        spark, [(1, "two\nlines"), (2, ""), (3, None)], "id int, name string"
    ).coalesce(1)
    write_csv(df, str(tmp_path / "names"), compression="gzip", maxRecordsPerFile="2")
    assert len(list(tmp_path.glob("names/part-*.csv.gz"))) == 2
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "names"), df.schema)
    ) == collect_sorted_rows(df)


def test_read_csv_shuffles_only_multiline_records(spark, tmp_path):
    df = frame(
        spark,
        [(i, "a\nb\nc" if i % 100 == 0 else "a") for i in range(1000)],
        "id int, name string",
    )
    write_csv(df, str(tmp_path / "names"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual_df = read_csv(spark, str(tmp_path / "names"), df.schema)
        assert count_shuffled_rows(actual_df) < 100
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(df)


def test_consolidation_does_not_shuffle_nonconflicting_results(spark, warehouse):
    feed_df = warehouse["assessment_results"]
    uploads_df = feed_df.limit(0).selectExpr(
        "*", "loaded_at AS received_at", "1L AS file_id", "1L AS line_no"
    )
    official_df = official_results(
        feed_df,
        uploads_df,
        make_raw_df(spark, "result_corrections", []),
        warehouse.school_year,
    )
    assert count_shuffled_rows(official_df) < 10
    assert collect_sorted_rows(official_df, "n_results") == [(1,)] * 1000


def test_build_aggregates_results_without_reshuffling(spark, warehouse, store):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        draft_layers(warehouse, store, MART_LAYERS)
        warehouse["dim_window"] = warehouse["dim_window"].hint("broadcast")
        assert count_shuffled_rows(warehouse.result_tallies("grade_label")) < 500


def test_checks_limit_ids_buffered_per_task(spark, warehouse):
    ids_df = spark.range(0, 1000, 1, 1).selectExpr("id % 2 AS id")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        counts_df = checks._partial_counts(
            ids_df, [(0, ids_df.id.isNotNull(), "id", False)]
        )
        assert collect_sorted_rows(counts_df, "n") == [(checks.BATCHES_AT_ONCE,)] * (
            1000 // checks.BATCHES_AT_ONCE
        )
    with patch.object(checks, "BYTES_PER_TASK", 1):
        result_dfs = [warehouse["assessment_results"]]
        assert checks._estimate_num_partitions(
            3 * result_dfs
        ) == 3 * checks._estimate_num_partitions(result_dfs)


def test_upsert_compares_only_existing_keys(spark, store):
    for version, (start, stop) in enumerate([(0, 500), (498, 1000)]):
        df = spark.range(start, stop).selectExpr(
            "id", f"{version} AS version", "'a' AS part"
        )
        with patch.object(merge, "latest", wraps=merge.latest) as latest_spy:
            store.publish(
                {
                    "rows": merge.upsert(
                        store, "rows", df, "id", ["version"], slice_label("part")
                    )
                }
            )
        assert latest_spy.call_args.args[0].count() == 2 * version
    assert collect_sorted_rows(store.read("rows"), "id", "version") == [
        (i, int(i >= 498)) for i in range(1000)
    ]


def test_declared_checks_find_duplicates_and_parent_keys_across_batches(
    spark, warehouse
):
    small_batches = configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    )
    with small_batches, patch.object(checks, "BATCHES_AT_ONCE", 2):
        outcome = evaluate_without_build(warehouse)
    assert [
        (check.column, outcome.violations[check]) for check in outcome.failed()
    ] == [("result_id", 2)] * 3


def test_partitions_are_discovered_without_observing_every_row(spark, store):
    df = frame(spark, [(1, "a"), (2, None), (3, "")], "id int, part string")
    with patch.object(type(df), "observe", side_effect=AssertionError):
        assert collect_sorted_rows(
            store.open(store.draft("rows", df, ["part"]))
        ) == collect_sorted_rows(df)
        assert (
            collect_sorted_rows(store.open(store.draft("rows", df.limit(0), ["part"])))
            == []
        )


def test_near_duplicate_search_shuffles_each_name_once(roster):
    assert count_shuffled_rows(near_duplicates(roster)) == 200


def test_declared_checks_find_unknown_schools_without_joining_results_to_roster(
    spark, tmp_path
):
    updated_at = parse_timestamp("2025-01-01")
    students = [
        *(student(str(i), school_id=str(i)) for i in range(200)),
        student("0", school_id="gone", updated_at=updated_at),
        student("199", school_id="1", updated_at=updated_at),
        student("homeschooled", school_id=None),
        student(None, school_id="gone"),
    ]
    tested_ids = [*map(str, range(200)), "homeschooled", "unrostered", None]
    results = [
        result(student_id, window_id)
        for student_id in tested_ids
        for window_id in ("W1", "W2", "W3")
    ]
    results.append(result("0", "W1", school_year="2023-2024"))
    schools = [school(str(i)) for i in (1, *range(198))]
    data_dir = write_tables(
        tmp_path, students=students, schools=schools, assessment_results=results
    )
    warehouse = Warehouse.from_parquet(spark, data_dir)
    no_broadcasts = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.object(
        suites, "checkpoint", wraps=suites.checkpoint
    ) as checkpoint_spy:
        outcome = evaluate_without_build(warehouse)
        assert count_shuffled_rows(checkpoint_spy.call_args.args[0]) == 3
    assert (
        outcome.violations[checks.relationships(FACT, "school_id", "dim_school")] == 6
    )
    assert (
        outcome.violations[checks.relationships(FACT, "student_id", "dim_student")] == 3
    )
    assert outcome == checks.evaluate_checks(warehouse, suites.DECLARED_CHECKS)
