import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, monotonically_increasing_id

from chalkline.dashboard import document
from chalkline.dashboard.queries import dashboard_json
from chalkline.dashboard.sql import DOCUMENT_VALUES
from chalkline.plans import build, export, queries, sql
from chalkline.plans.hardened import build_hardened
from chalkline.quality import sql as quality_sql
from chalkline.sources.schemas import EXTRACTS
from chalkline.sources.store import Store
from chalkline.warehouse.models import FACT, TABLES, Warehouse
from chalkline.warehouse.sql import STUDENT_GROWTH, WAREHOUSE
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    correction,
    parametrize_queries,
    parse_timestamp,
    result,
    collect_sorted_rows,
    school,
    student,
    write_tables,
)

CLEAN_TABLES = dict(
    students=[student("1"), student("2")],
    assessment_results=[
        result(student_id, window_id, 300.0, 5)
        for student_id in "12"
        for window_id in ("W1", "W3")
    ],
)


class FailingStore(Store):
    """A store that simulates a failure partway through writing the given table."""

    def __init__(self, spark, root, failing_table):
        super().__init__(spark, root)
        self.failing = failing_table

    def draft(self, name, df, partitioned_by=()):
        if name == self.failing:
            df = df.filter(
                assert_true(monotonically_increasing_id() < 1, "disk full").isNull()
            )
        return super().draft(name, df, partitioned_by)


def expect_write_failure():
    return pytest.raises((PySparkException, Py4JJavaError), match="disk full")


@parametrize_queries(
    {
        queries.materialize_view: sql.VIEW_ROW_COUNTS,
        queries.materialize_table: sql.TABLE_ROW_COUNTS,
        queries.table_row_counts: sql.TABLE_ROW_COUNTS,
        queries.hardened_build: sql.HARDENED_AT_RISK_ROSTER,
        queries.results_consolidation: sql.OFFICIAL_RESULTS,
        queries.csv_export: STUDENT_GROWTH,
    }
)
def test_matches_reference_sql(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)


def test_gated_statuses_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.warehouse_build_gated(spark, data_dir), data_dir, sql.GATED_STATUSES
    )


def test_full_build_overwrites_all_tables_and_records_check_results(
    spark, odd_dir, store
):
    store.replace(FACT, spark.range(3))
    summary = build.build_all(Warehouse.from_parquet(spark, odd_dir), store).collect()
    published = Store(spark, store.root)
    for name in TABLES:
        assert_matches_sql(published.read(name), odd_dir, f"{WAREHOUSE} FROM {name}")
    assert_matches_sql(
        published.read(build.CHECK_RESULTS), odd_dir, quality_sql.DECLARED_CHECKS
    )
    n_source_checks = (
        published.read(build.CHECK_RESULTS)
        .filter(col("table_name").isin(*EXTRACTS))
        .count()
    )
    assert (
        len(summary),
        n_source_checks + sum(model.n_checks for model in summary),
    ) == (11, 38)


def test_gated_build_completes_independent_branches_and_keeps_previous_versions(
    spark, tmp_path, store
):
    store.replace("dim_school", spark.range(3))
    data_dir = write_tables(
        tmp_path / "raw", **CLEAN_TABLES, schools=[school("other", school_level="High")]
    )
    outcome = build.build_gated(Warehouse.from_parquet(spark, data_dir), store)
    assert outcome.failed == {"stg_schools"}
    assert outcome.skipped == {
        "dim_school",
        *(name for name in TABLES if name.startswith("rpt_")),
    }
    assert (store.read(FACT).count(), store.read("dim_school").count()) == (4, 3)
    assert not list((tmp_path / "store").glob("rpt_*"))


def test_resumed_build_rebuilds_only_incomplete_or_stale_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", **CLEAN_TABLES)
    target = str(tmp_path / "store")

    def run_build(store, school_year="2024-2025"):
        warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
        build.build_resumable(warehouse, store, build.fingerprint(spark, [data_dir]))
        return {
            name: (run_no, n_rows)
            for name, run_no, n_rows in build.summarize_completed_tables(
                store
            ).collect()
        }

    with expect_write_failure():
        run_build(FailingStore(spark, target, FACT))
    assert set(Store(spark, target).tables) == {
        "dim_student",
        "dim_school",
        "dim_subject",
        "dim_window",
    }

    completed = run_build(Store(spark, target))
    assert (
        completed["dim_student"],
        completed[FACT],
        completed["rpt_at_risk_cohorts"],
    ) == ((1, 2), (2, 4), (2, 2))
    assert run_build(Store(spark, target)) == completed

    write_tables(data_dir, **CLEAN_TABLES | dict(students=[student("1")]))
    assert run_build(Store(spark, target))["dim_student"] == (4, 1)
    assert run_build(Store(spark, target), "2023-2024")[FACT] == (5, 0)


def test_hardened_build_publishes_atomically(spark, odd_dir, small_dir, store):
    sources = Warehouse.from_parquet(spark, odd_dir)
    build_hardened(sources, store)
    assert (
        store.read(FACT).count() + store.read("rejected_results").count()
        == sources["assessment_results"].count()
    )
    assert (
        store.read("dim_student").count() + store.read("rejected_students").count()
        == sources["students"].count()
    )

    with expect_write_failure():
        build_hardened(
            Warehouse.from_parquet(spark, small_dir),
            FailingStore(spark, store.root, "rpt_at_risk_cohorts"),
        )
    assert Store(spark, store.root).tables == store.tables


def test_export_round_trips_dashboard_and_tables(spark, odd_dir, tmp_path):
    warehouse = Warehouse.from_parquet(spark, odd_dir)
    export.run_export(warehouse, str(tmp_path), publish_anyway=True)
    records = document.read_records(spark, str(tmp_path / document.FILE_NAME))
    assert_matches_sql(document.flatten_records(records), odd_dir, DOCUMENT_VALUES)
    for name in TABLES:
        assert_matches_sql(
            export.read_exported(warehouse, str(tmp_path), name),
            odd_dir,
            f"{WAREHOUSE} FROM {name}",
        )


def test_midyear_build_uses_winter_as_latest_window(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    window_mapping = {"W2": "W3", "W3": "W2"}
    results = tables["assessment_results"]
    swapped = [
        row | {"window_id": window_mapping.get(row["window_id"], row["window_id"])}
        for row in results
    ]
    swapped_dir = write_tables(
        tmp_path / "swapped", **tables | {"assessment_results": swapped}
    )
    values_df = queries.midyear_build(
        spark, odd_dir, target=str(tmp_path / "store")
    ).cache()
    for sections, data_dir in [
        (("kpis", "drill", "growth_flags", "at_risk_top"), swapped_dir),
        (("meta", "subjects", "trends", "benchmark_mix"), odd_dir),
    ]:
        predicate = f"section IN {sections}"
        assert_matches_sql(
            values_df.filter(predicate),
            data_dir,
            f"FROM ({DOCUMENT_VALUES}) WHERE {predicate}",
        )
    store = Store(spark, str(tmp_path / "store"))
    for name in ("rpt_student_growth", "rpt_at_risk_cohorts"):
        assert_matches_sql(store.read(name), swapped_dir, f"{WAREHOUSE} FROM {name}")
    counts = collect_sorted_rows(
        values_df.filter("section = 'tables'"), "field_name", "number_value"
    )
    assert counts == sorted((name, store.read(name).count()) for name in TABLES)


@pytest.mark.parametrize(("score", "counts_as"), [(1e18, 1e18), (-1.7e308, -1e270)])
def test_extreme_score_fails_range_check_without_aborting_build(
    spark, tmp_path, store, score, counts_as
):
    results = [result("1", "W1", 100.0), result("1", "W3", score, 5)]
    results += [result("2", "W1", 100.2), result("2", "W3", 130.2)]
    data_dir = write_tables(
        tmp_path / "raw", students=CLEAN_TABLES["students"], assessment_results=results
    )
    build.build_all(Warehouse.from_parquet(spark, data_dir), store)
    failed_checks = collect_sorted_rows(
        store.read(build.CHECK_RESULTS).filter("NOT passed")
    )
    assert failed_checks == [("accepted_range", FACT, "scaled_score", 1, False)]
    growth = collect_sorted_rows(
        store.read("rpt_student_growth"), "student_id", "scaled_growth"
    )
    assert growth == [("1", pytest.approx(counts_as, rel=1e-15)), ("2", 30.0)]
    averages_df = dashboard_json(spark, data_dir).filter(
        "field_name IN ('avg_growth', 'avg_scaled')"
    )
    assert collect_sorted_rows(averages_df, "number_value") == 2 * [
        (pytest.approx(counts_as / 2),)
    ]


def test_consolidation_merges_feed_uploads_and_corrections_into_reports(
    spark, tmp_path
):
    header = "result_id,student_id,subject_id,window_id,school_year,scaled_score,percentile_rank,benchmark_category"
    lines = [
        "a,1,RDG,W1,2024-2025,540,30,On Watch",
        "u,1,RDG,W3,2024-2025,540,30,On Watch",
    ]
    body = "\n".join([header, *lines])
    upload = dict(
        file_id=1,
        file_name="f",
        school_id="A",
        received_at=parse_timestamp("2025-01-02"),
        body=body,
    )
    feed = [
        result("1", "W1", result_id="a"),
        result("1", "W2", result_id="b"),
        result("1", "W3", result_id="z"),
    ]
    rescore = feed[1] | correction("b", "2025-03-01", scaled_score=7.0)
    tables = dict(
        extract_files=[upload],
        result_corrections=[rescore, correction("z", "2025-03-01", "void")],
    )
    data_dir = write_tables(
        tmp_path / "raw", students=[student("1")], assessment_results=feed, **tables
    )
    official_df = queries.results_consolidation(
        spark, data_dir, target=str(tmp_path / "store")
    )
    assert set(collect_sorted_rows(official_df, "arrived_at", "n_results")) == {
        (parse_timestamp("2025-01-02"), 1)
    }
    expected = [("a", 500.0, "feed"), ("b", 7.0, "correction"), ("u", 540.0, "upload")]
    assert (
        collect_sorted_rows(official_df, "result_id", "scaled_score", "source")
        == expected
    )
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read("rpt_student_growth"),
        "scaled_growth",
    ) == [(40.0,)]
