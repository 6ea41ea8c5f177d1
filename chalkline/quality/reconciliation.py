"""Report-level checks: source-to-report count reconciliation and comparison of two report builds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from chalkline.dashboard import datasets
from chalkline.operators.combine import skew_join, union_all
from chalkline.session import checkpoint
from chalkline.warehouse.models import Warehouse
from chalkline.warehouse.reports import (
    TREND_CELL_COLUMNS,
    TREND_KEY,
    compute_trend_metrics,
)
from chalkline.warehouse.tallies import merge_aggregates


def reconcile_result_counts(warehouse: Warehouse) -> DataFrame:
    """Return per-subject counts of raw results, results dropped at each step, and results in each report.

    Dropped counts come from the raw feed and report counts from the reports themselves, so matching totals
    are an independent check rather than true by construction.
    """
    students = warehouse["dim_student"].selectExpr(
        "student_id", "school_id", "true AS is_rostered"
    )
    schools = warehouse["dim_school"].selectExpr("school_id", "true AS is_known_school")
    status_counts = (
        skew_join(warehouse["assessment_results"], students, ["student_id"], "left")
        .groupBy(
            "subject_id",
            "school_id",
            "is_rostered",
            col("school_year").eqNullSafe(warehouse.school_year).alias("is_this_year"),
            isnotnull("window_id").alias("has_window"),
        )
        .agg(count("*").alias("n_raw"))
    )
    drop_conditions = {
        "n_other_year": ~col("is_this_year"),
        "n_no_student": isnull("is_rostered"),
        "n_no_school": isnull("is_known_school"),
        "n_no_window": ~col("has_window"),
    }
    drop_reason = coalesce(
        *(when(condition, name) for name, condition in drop_conditions.items())
    )
    raw_counts = skew_join(status_counts, schools, ["school_id"], "left").select(
        "subject_id",
        "n_raw",
        *(
            when(drop_reason == name, col("n_raw")).alias(name)
            for name in drop_conditions
        ),
    )
    aggregates = checkpoint(warehouse.school_tallies(*datasets.AGGREGATION_KEY))
    counts = union_all(
        [
            raw_counts,
            compute_trend_metrics(
                merge_aggregates(aggregates, TREND_CELL_COLUMNS)
            ).selectExpr("subject_id", "n_assessments AS n_in_trends"),
            datasets.benchmark_mix(aggregates).selectExpr(
                "subject_id", "n AS n_in_mix"
            ),
            datasets.drill(aggregates).selectExpr("subject_id", "n AS n_in_drill"),
        ]
    )
    return counts.groupBy("subject_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def diff_reports(
    report_a: DataFrame,
    report_b: DataFrame,
    key: Sequence[str],
    count_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return the differences between two versions of a report as ``measure``, ``value_a`` and ``value_b``.

    Rows are matched on ``key`` with null-safe equality. A row missing from one version is reported once, with
    ``count_column`` as the measure.
    """
    all_measures = [count_column, *measures]
    combined = union_all(
        report.selectExpr(
            *key, *(f"double({name}) AS {name}_{side}" for name in all_measures)
        )
        for side, report in {"a": report_a, "b": report_b}.items()
    )
    aligned = combined.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in key)
    )
    comparisons = array(
        [
            expr(
                f"struct('{name}' AS measure, {name}_a AS value_a, {name}_b AS value_b)"
            )
            for name in all_measures
        ]
    )
    in_both = isnotnull(f"{count_column}_a") & isnotnull(f"{count_column}_b")
    return (
        aligned.select(*key, in_both.alias("in_both"), inline(comparisons))
        .filter(
            ~equal_null("value_a", "value_b")
            & (col("in_both") | (col("measure") == count_column))
        )
        .drop("in_both")
    )


def compare_report_conventions(warehouse: Warehouse) -> DataFrame:
    """Compare the proficiency report (A) with a version built using common dataframe library defaults (B).

    These libraries round half to even and drop groups with a null key.
    """
    aggregates = checkpoint(warehouse.school_tallies(*TREND_KEY))
    alternate_report = compute_trend_metrics(
        aggregates.dropna(subset=list(TREND_CELL_COLUMNS)), half_even=True
    )
    measures = ["avg_scaled_score", "avg_percentile", "pct_proficient", "pct_at_risk"]
    return diff_reports(
        compute_trend_metrics(aggregates),
        alternate_report,
        TREND_KEY,
        "n_assessments",
        measures,
    )
