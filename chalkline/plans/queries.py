"""Batch job entry points. Each reads a directory of raw Parquet tables and returns its output or a summary.

Jobs write to ``target``, which defaults to a new directory under the session's shared scratch directory. Incremental
jobs replay the feed to simulate scheduled runs: one run per cutoff in ``cuts``, and one for the remaining rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkline.dashboard import document
from chalkline.operators.combine import skew_join, union_all
from chalkline.plans import build, export, incremental
from chalkline.plans.consolidation import OFFICIAL_TABLE, build_from_official
from chalkline.plans.hardened import build_hardened
from chalkline.plans.incremental import filter_arrived_before
from chalkline.rules import (
    FALL,
    SCHOOL_YEAR,
    WINTER,
    GrowthCutoffs,
    GrowthPeriod,
    PriorityPoints,
)
from chalkline.session import map_in_parallel, new_scratch_path
from chalkline.sources.store import Store
from chalkline.sources.tables import ParquetSources, read_tables, row_counts
from chalkline.uploads.loading import ACCEPTED_TABLE, load_uploads
from chalkline.uploads.parsing import build_alias_map
from chalkline.warehouse.models import (
    STUDENT_BUCKETED_TABLES,
    LAYERS,
    TABLES,
    Warehouse,
)
from chalkline.warehouse.sizes import count_table_rows


def materialize_view(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Publish the three staging views and return their row counts, querying each view by name."""
    return row_counts(
        build.publish_views(Warehouse.from_parquet(spark, data_dir, school_year))
    )


def materialize_table(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Materialize the star schema and the reports without running checks, and return their row counts."""
    store = Store(spark, target or new_scratch_path(spark, "warehouse"))
    store.publish(
        build.draft_layers(
            Warehouse.from_parquet(spark, data_dir, school_year), store, LAYERS
        )
    )
    return row_counts({name: store.read(name) for name in TABLES})


def table_row_counts(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return the row count each table would have if built now, without writing anything."""
    return count_table_rows(Warehouse.from_parquet(spark, data_dir, school_year))


def midyear_build(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    period: GrowthPeriod = GrowthPeriod(FALL, WINTER),
    cuts: GrowthCutoffs = GrowthCutoffs(),
    points: PriorityPoints = PriorityPoints(),
    target: str | None = None,
) -> DataFrame:
    """Build the warehouse and the dashboard up to Winter; return the document's values and the tables' row counts."""
    store = Store(spark, target or new_scratch_path(spark, "midyear"))
    path = build.build_with_dashboard(
        Warehouse(
            ParquetSources(spark, data_dir), school_year, cuts, points, period=period
        ),
        store,
    )
    counts = row_counts({name: store.read(name) for name in TABLES}).selectExpr(
        "'tables' AS section",
        "1L AS item_no",
        "table_name AS field_name",
        "double(n_rows) AS number_value",
    )
    return union_all(
        [document.flatten_records(document.read_records(spark, path)), counts]
    )


def warehouse_build_gated(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    tolerances: Sequence[int] = (0, 3),
) -> DataFrame:
    """Run a gated build per tolerance, each in its own directory, and return the status of every model."""

    def run_gated_build(allowed_pct: int) -> DataFrame:
        warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
        result = build.build_gated(
            warehouse, Store(spark, new_scratch_path(spark, "gated")), allowed_pct
        )
        return result.to_frame(spark).select(lit(allowed_pct).alias("allowed_pct"), "*")

    return union_all(map_in_parallel(spark, run_gated_build, tolerances).values())


def hardened_build(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Build the warehouse, excluding quarantined rows, and return its at-risk roster."""
    store = Store(spark, target or new_scratch_path(spark, "hardened"))
    build_hardened(Warehouse.from_parquet(spark, data_dir, school_year), store)
    return store.read("rpt_at_risk_cohorts")


def results_consolidation(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Reconcile the feed, uploads and corrections, build the reports from them, and return the official results."""
    files, aliases, corrections = read_tables(
        spark, data_dir, "extract_files", "column_aliases", "result_corrections"
    )
    store = Store(spark, target or new_scratch_path(spark, "official"))
    load_uploads(store, files, build_alias_map(aliases))
    uploads = skew_join(
        store.read(ACCEPTED_TABLE), files.select("file_id", "received_at"), ["file_id"]
    )
    build_from_official(
        Warehouse.from_parquet(spark, data_dir, school_year),
        uploads,
        corrections,
        store,
    )
    return store.read(OFFICIAL_TABLE)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Export the star schema and the reports as CSV, then read back and return the growth report."""
    export_dir = target or new_scratch_path(spark, "export")
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    warehouse.keep_by_student(*STUDENT_BUCKETED_TABLES)
    warehouse.compute_once("dim_student")
    export.export_warehouse(warehouse, export_dir)
    return export.read_exported(warehouse, export_dir, "rpt_student_growth")


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-01-01", "2025-05-20"),
    target: str | None = None,
) -> DataFrame:
    """Load the result feed incrementally, repeating the last run to simulate a retry, and return the fact table."""
    feed, students, windows = read_tables(
        spark, data_dir, "assessment_results", "students", "benchmark_windows"
    )
    store = Store(spark, target or new_scratch_path(spark, "fact"))
    for cutoff in (*cuts, None, None):
        incremental.load_fact(
            store, filter_arrived_before(feed, cutoff), students, windows
        )
    return store.read(incremental.CURRENT_FACT)


def fact_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-02-01",),
    target: str | None = None,
) -> DataFrame:
    """Load the original results, merge vendor corrections incrementally, and return the current non-void results."""
    feed, corrections = read_tables(
        spark, data_dir, "assessment_results", "result_corrections"
    )
    store = Store(spark, target or new_scratch_path(spark, "corrected"))
    incremental.load_originals(store, feed)
    for cutoff in (*cuts, None):
        incremental.apply_corrections(
            store, filter_arrived_before(corrections, cutoff, "received_at")
        )
    return incremental.corrected_results(store)


def fact_history_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load prior school years, merge in the current feed, and summarize the changes per year and window."""
    history, feed = read_tables(
        spark, data_dir, "assessment_history", "assessment_results"
    )
    store = Store(spark, target or new_scratch_path(spark, "history"))
    incremental.backfill_history(store, history)
    previous_snapshot = store.tables[incremental.HISTORY_TABLE]
    incremental.backfill_history(store, feed)
    return incremental.summarize_backfill(store, previous_snapshot)


def trends_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    first_published: str = "2025-05-27",
    target: str | None = None,
) -> DataFrame:
    """Publish the proficiency report, refresh it with late-arriving results, and return the restated cells."""
    sources = ParquetSources(spark, data_dir)
    initial_sources = {
        **sources,
        "assessment_results": filter_arrived_before(
            sources["assessment_results"], first_published
        ),
    }
    store = Store(spark, target or new_scratch_path(spark, "trends"))
    incremental.refresh_trends(store, initial_sources, school_year)
    initial_report = store.read(incremental.TRENDS)
    incremental.refresh_trends(store, sources, school_year)
    return incremental.find_restated_cells(
        initial_report, store.read(incremental.TRENDS)
    )
