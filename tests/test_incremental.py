import pytest

from chalkline.plans import incremental, queries, sql
from chalkline.plans.incremental import filter_arrived_before
from chalkline.sources.store import Store
from chalkline.sources.tables import ParquetSources
from chalkline.warehouse.sql import PROFICIENCY_TRENDS
from tests.support import (
    LOOKUPS,
    assert_matches_sql,
    configured,
    correction,
    parametrize_queries,
    parse_timestamp,
    make_raw_df,
    result,
    collect_sorted_rows,
    student,
    write_tables,
)


@parametrize_queries(
    {
        queries.fact_incremental_load: sql.LOADED_FACT,
        queries.fact_corrections_merge: sql.CORRECTED_RESULTS,
        queries.fact_history_backfill: sql.BACKFILL_EFFECT,
        queries.trends_incremental_refresh: sql.RESTATED_CELLS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def folders_by_window(store, table_name):
    return {
        label.split("_")[1]: folders
        for label, folders in store.tables[table_name].slices.items()
    }


def test_interrupted_load_recovers_and_preserves_unaffected_partitions(
    spark, store, monkeypatch
):
    windows_df = make_raw_df(spark, "benchmark_windows", LOOKUPS["benchmark_windows"])
    lookups = make_raw_df(spark, "students", [student("1")]), windows_df
    initial_rows = [
        result("1", "W1", result_id="stays"),
        result("1", "W2", result_id="moves"),
    ]
    same_timestamp_row = result("1", "W3", result_id="straggler")
    resent_row = result(
        "1", "W3", result_id="moves", loaded_at=parse_timestamp("2025-06-01")
    )
    feed_df = make_raw_df(
        spark, "assessment_results", [*initial_rows, same_timestamp_row, resent_row]
    )
    incremental.load_fact(
        store, make_raw_df(spark, "assessment_results", initial_rows), *lookups
    )
    folders_before = folders_by_window(store, incremental.CURRENT_FACT)

    def interrupt_publish(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(store, "publish", interrupt_publish)
    with pytest.raises(InterruptedError):
        incremental.load_fact(store, feed_df, *lookups)
    reopened_store = Store(spark, store.root)
    incremental.load_fact(reopened_store, feed_df, *lookups)

    loaded_rows = collect_sorted_rows(
        reopened_store.read(incremental.CURRENT_FACT), "result_id", "window_id"
    )
    assert loaded_rows == [("moves", "W3"), ("stays", "W1"), ("straggler", "W3")]
    folders_after = folders_by_window(reopened_store, incremental.CURRENT_FACT)
    assert (set(folders_after), folders_after["W1"]) == (
        {"W1", "W3"},
        folders_before["W1"],
    )


def test_voided_result_is_not_restored_by_stale_rescore_or_resend(spark, store):
    feed = [result("1", "W1", result_id=result_id) for result_id in "ab"]
    void = correction("a", "2025-02-01", "void")
    stale_rescore = correction(
        "a", "2025-01-15", scaled_score=1.0, received_at=parse_timestamp("2025-03-01")
    )
    resent_rows = [
        row | dict(scaled_score=2.0, loaded_at=parse_timestamp("2025-04-01"))
        for row in feed
    ]
    incremental.load_originals(store, make_raw_df(spark, "assessment_results", feed))
    incremental.apply_corrections(
        store, make_raw_df(spark, "result_corrections", [void])
    )
    incremental.apply_corrections(
        store, make_raw_df(spark, "result_corrections", [stale_rescore])
    )
    incremental.load_originals(
        store, make_raw_df(spark, "assessment_results", feed + resent_rows)
    )
    assert collect_sorted_rows(
        incremental.corrected_results(store), "result_id", "scaled_score"
    ) == [("b", 2.0)]


def test_backfill_preserves_files_of_unaffected_partitions(spark, store):
    history_rows = [result("1", "W1"), result("1", "W2", 1.0, result_id="again")]
    incremental.backfill_history(
        store, make_raw_df(spark, "assessment_history", history_rows)
    )
    folders_before = folders_by_window(store, incremental.HISTORY_TABLE)
    incremental.backfill_history(
        store,
        make_raw_df(
            spark, "assessment_results", [history_rows[1] | dict(scaled_score=0.5)]
        ),
    )
    assert (
        folders_by_window(store, incremental.HISTORY_TABLE)["W1"]
        == folders_before["W1"]
    )
    assert collect_sorted_rows(
        store.read(incremental.HISTORY_TABLE), "window_id", "scaled_score"
    ) == [("W1", 500.0), ("W2", 0.5)]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, store
):
    sources = ParquetSources(spark, odd_dir)
    for cutoff in ("2000-01-01", "2025-01-25", None):
        feed_df = filter_arrived_before(sources["assessment_results"], cutoff)
        incremental.refresh_trends(store, {**sources, "assessment_results": feed_df})
    version = store.version
    incremental.refresh_trends(store, sources)
    assert store.version == version
    assert_matches_sql(store.read(incremental.TRENDS), odd_dir, PROFICIENCY_TRENDS)


def test_single_row_upsert_rewrites_only_one_file(spark, store):
    lookups = make_raw_df(spark, "students", []), make_raw_df(
        spark, "benchmark_windows", LOOKUPS["benchmark_windows"]
    )
    feed = [result("1", "W1") for _ in range(2000)]
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        incremental.load_fact(
            store, make_raw_df(spark, "assessment_results", feed), *lookups
        )
        for i in (7, 1500, 7):
            files_before = set(store.read(incremental.CURRENT_FACT).inputFiles())
            feed[i] |= dict(
                scaled_score=feed[i]["scaled_score"] + 1,
                loaded_at=parse_timestamp(f"2025-06-{store.version:02}"),
            )
            incremental.load_fact(
                store, make_raw_df(spark, "assessment_results", [feed[i]]), *lookups
            )
            assert (
                len(
                    files_before
                    - set(store.read(incremental.CURRENT_FACT).inputFiles())
                )
                == 1
                < len(files_before)
            )
    stored_rows = collect_sorted_rows(
        store.read(incremental.CURRENT_FACT), "result_id", "scaled_score"
    )
    assert stored_rows == [(row["result_id"], row["scaled_score"]) for row in feed]


def test_refresh_counts_late_arriving_rows_with_same_load_timestamp(
    spark, tmp_path, store
):
    sources = ParquetSources(
        spark, write_tables(tmp_path / "raw", students=[student("1")])
    )
    row = result("1", "W1")
    for n_copies in (1, 3):
        feed_df = make_raw_df(spark, "assessment_results", [row] * n_copies)
        incremental.refresh_trends(store, {**sources, "assessment_results": feed_df})
        assert collect_sorted_rows(store.read(incremental.TRENDS), "n_assessments") == [
            (n_copies,)
        ]
