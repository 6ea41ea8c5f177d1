"""Enrollment jobs and reports, computed from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from chalkline.enrollment import attribution, snapshots, timeline
from chalkline.rules import MAIN_WINDOWS, SCHOOL_YEAR
from chalkline.session import new_scratch_path, scratch_table
from chalkline.sources.store import Store
from chalkline.sources.tables import read_table, read_tables
from chalkline.warehouse.current import get_latest_deliveries, read_all_years, read_year


def student_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each student's school, grade and flags, and return the stored table."""
    store = Store(spark, target or new_scratch_path(spark, "student-history"))
    return store.replace(
        "student_history",
        timeline.build_scd2_versions(read_table(spark, data_dir, "enrollment_changes")),
    )


def student_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each testing window's roster snapshot into a slowly changing dimension and return the dimension."""
    changes, windows = read_tables(
        spark, data_dir, "enrollment_changes", "benchmark_windows"
    )
    dates = timeline.get_window_dates(windows)
    rosters = scratch_table(timeline.enrolled_at_windows(changes, dates), "rosters")
    store = Store(spark, target or new_scratch_path(spark, "student-snapshots"))
    for window_id in sorted(dates, key=dates.get):
        snapshots.merge_snapshot(
            store, rosters.filter(col("window_id") == window_id), dates[window_id]
        )
    return store.read(snapshots.DIMENSION_TABLE)


def results_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results from all years with the student's school, grade and flags as of the test date."""
    dated_results = read_all_years(spark, data_dir).withColumn(
        "as_of_date", to_date("tested_at")
    )
    results = get_latest_deliveries(
        dated_results, "student_id", "school_year", "as_of_date"
    )
    return timeline.with_state_as_of(
        results, read_table(spark, data_dir, "enrollment_changes"), "as_of_date"
    )


def proficiency_as_of(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute proficiency attributed to each student's school and grade as of the testing window."""
    changes, windows = read_tables(
        spark, data_dir, "enrollment_changes", "benchmark_windows"
    )
    enrollments = timeline.enrolled_at_windows(
        changes, timeline.get_window_dates(windows)
    )
    return attribution.compute_proficiency_as_of_window(
        read_year(spark, data_dir, school_year), enrollments
    )


def participation_rates(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute the percentage of enrolled students with a valid score, by school, core subject and main window."""
    changes, windows = read_tables(
        spark, data_dir, "enrollment_changes", "benchmark_windows"
    )
    dates = timeline.get_window_dates(
        windows.filter(col("window_id").isin(*MAIN_WINDOWS))
    )
    enrollments = timeline.enrolled_at_windows(changes, dates)
    return attribution.compute_participation(
        read_year(spark, data_dir, school_year), enrollments
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mid-year transfers between each pair of schools."""
    return timeline.count_transfers(
        *read_tables(spark, data_dir, "enrollment_changes", "schools")
    )
