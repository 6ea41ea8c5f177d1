"""Data quality reports computed from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline import rules
from chalkline.operators.combine import union_all
from chalkline.operators.sampling import stratified_sample
from chalkline.quality import findings, reconciliation
from chalkline.quality.checks import (
    accepted_range,
    accepted_values,
    not_null,
    relationships,
)
from chalkline.quality.quarantine import split_results
from chalkline.quality.suites import evaluate_gate, evaluate_without_build
from chalkline.quality.timeliness import summarize_arrival_lags
from chalkline.rules import SCHOOL_YEAR
from chalkline.session import new_scratch_path
from chalkline.sources.store import Store
from chalkline.sources.tables import ParquetSources, read_table, read_tables
from chalkline.warehouse.current import get_latest_deliveries
from chalkline.warehouse.models import Warehouse


def dq_suite(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Evaluate every declared check on the sources, staging views and marts."""
    return evaluate_without_build(
        Warehouse.from_parquet(spark, data_dir, school_year)
    ).to_frame(spark)


def dq_gate(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Evaluate the strict quality gate checks that a run must pass before publishing."""
    return evaluate_gate(Warehouse.from_parquet(spark, data_dir, school_year)).to_frame(
        spark
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student ids, result ids and (student, subject, year, window) keys in the raw tables."""
    students, results = read_tables(spark, data_dir, "students", "assessment_results")
    result_grain = ["student_id", "subject_id", "school_year", "window_id"]
    return union_all(
        [
            findings.find_duplicate_keys(students, {"student_id": ["student_id"]}),
            findings.find_duplicate_keys(
                results, {"result_id": ["result_id"], "result_grain": result_grain}
            ),
        ]
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records with a null in a required column."""
    required_columns = {
        "assessment_results": [
            "result_id",
            "student_id",
            "scaled_score",
            "percentile_rank",
        ],
        "students": ["student_id", "grade_level"],
        "schools": ["school_id"],
    }
    checks = [
        not_null(table, column)
        for table, columns in required_columns.items()
        for column in columns
    ]
    return findings.find_missing_values(ParquetSources(spark, data_dir), checks)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, school levels and grades that are not among the accepted values."""
    checks = [
        accepted_values("assessment_results", "benchmark_category", rules.CATEGORIES),
        accepted_values("schools", "school_level", rules.SCHOOL_LEVELS),
        accepted_values("students", "grade_level", rules.GRADES),
    ]
    return findings.find_unaccepted_values(ParquetSources(spark, data_dir), checks)


def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose score, percentile or grade is out of range."""
    checks = [
        accepted_range("assessment_results", "scaled_score", rules.SCORE_RANGE),
        accepted_range("assessment_results", "percentile_rank", rules.PERCENTILE_RANGE),
        accepted_range("students", "grade_level", rules.GRADE_RANGE),
    ]
    return findings.find_out_of_range(ParquetSources(spark, data_dir), checks)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the raw extracts."""
    checks = [
        relationships("assessment_results", "student_id", "students"),
        relationships(
            "assessment_results", "test_school_id", "schools", parent_column="school_id"
        ),
        relationships("assessment_results", "subject_id", "subjects"),
        relationships("assessment_results", "window_id", "benchmark_windows"),
        relationships("students", "school_id", "schools"),
    ]
    return findings.find_orphan_keys(ParquetSources(spark, data_dir), checks)


def duplicate_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple roster rows, reporting the retained enrollment and any conflicts."""
    return findings.find_conflicting_enrollments(
        read_table(spark, data_dir, "students")
    )


def result_quarantine(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Publish the result feed as clean and rejected tables, and return the rejected rows with their reasons."""
    split = split_results(ParquetSources(spark, data_dir), school_year)
    store = Store(spark, target or new_scratch_path(spark, "quarantine"))
    store.publish(
        store.draft_all(
            {"clean_results": split.accepted, "rejected_results": split.rejected}
        )
    )
    return store.read("rejected_results").drop("test_school_id", "tested_at")


def report_reconciliation(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Count the raw results included in the reports and those dropped at each step."""
    return reconciliation.reconcile_result_counts(
        Warehouse.from_parquet(spark, data_dir, school_year)
    )


def report_parity(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Find proficiency report values that depend on the rounding mode or the handling of null grouping keys."""
    return reconciliation.compare_report_conventions(
        Warehouse.from_parquet(spark, data_dir, school_year)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize result arrival lag by school and window."""
    return summarize_arrival_lags(read_table(spark, data_dir, "assessment_results"))


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of results for a scoring audit, stratified by testing school and window."""
    strata = ["test_school_id", "window_id"]
    results = get_latest_deliveries(
        read_table(spark, data_dir, "assessment_results"), *strata, "scaled_score"
    )
    return stratified_sample(results, strata, "result_id", one_in, seed)
