"""Standalone queries for each dashboard dataset, computed from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.dashboard import datasets, districts, document
from chalkline.rules import SCHOOL_YEAR, TOP_AT_RISK
from chalkline.session import new_scratch_path
from chalkline.sources.tables import read_table
from chalkline.warehouse.models import Warehouse
from chalkline.warehouse.summaries import growth_tallies, get_top_at_risk
from chalkline.warehouse.tallies import to_partial_aggregates


def dash_meta(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return the header: school year and counts of students, schools, districts and assessments."""
    results, *dimensions = Warehouse.from_parquet(spark, data_dir, school_year).star()
    return datasets.header(to_partial_aggregates(results), *dimensions, school_year)


def dash_subject_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject filter's display name for each subject id, including subjects with no results."""
    return datasets.get_subject_names(read_table(spark, data_dir, "subjects"))


def dash_kpis(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute the four headline KPIs: Spring proficiency and risk, mean growth and percent with strong growth."""
    results, *dimensions = Warehouse.from_parquet(spark, data_dir, school_year).star()
    return datasets.headline(
        to_partial_aggregates(results), growth_tallies(results, *dimensions)
    )


def dash_slice(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute the headline KPIs for each combination of district and subject filters."""
    star = Warehouse.from_parquet(spark, data_dir, school_year).star()
    return datasets.headline_by_filter(*star, growth_tallies(*star))


def dash_trends(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute district trends with each class weighted equally."""
    return datasets.trends(
        Warehouse.from_parquet(spark, data_dir, school_year)["rpt_proficiency_trends"]
    )


def dash_trends_weighted(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute district trends with each result weighted equally."""
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    return datasets.compute_weighted_trends(
        warehouse.school_tallies(*datasets.TREND_KEY)
    )


def dash_benchmark_mix(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Count results per benchmark category by district, subject and window."""
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    return datasets.benchmark_mix(
        warehouse.school_tallies(*datasets.MIX_KEY, "window_id")
    )


def dash_mix_share(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute each category's share of its district, subject and window, for a 100 percent stacked chart."""
    return datasets.compute_mix_shares(dash_benchmark_mix(spark, data_dir, school_year))


def dash_drill(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute Spring metrics by district, school, grade and subject."""
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    return datasets.drill(warehouse.school_tallies(*datasets.DRILL_KEY, "window_id"))


def dash_drill_rollup(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Roll up Spring metrics to every level of the drill-down hierarchy."""
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    return datasets.aggregate_drill_levels(
        warehouse.school_tallies(*datasets.DRILL_KEY, "window_id")
    )


def dash_growth_flags(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Count growth records per flag, by district and subject."""
    return datasets.growth_flags(
        Warehouse.from_parquet(spark, data_dir, school_year).growth_tallies()
    )


def dash_at_risk_top(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    k: int = TOP_AT_RISK,
    district_name: str | None = None,
    subject_id: str | None = None,
) -> DataFrame:
    """Return the highest-priority rows of the at-risk roster, optionally filtered by district and subject."""
    group_cols = [
        name
        for name, value in zip(
            datasets.FILTER_COLUMNS, (district_name, subject_id), strict=True
        )
        if value is not None
    ]
    at_risk = Warehouse.from_parquet(spark, data_dir, school_year).urgent_rows(
        k, group_cols
    )
    return get_top_at_risk(
        datasets.apply_filters(at_risk, district_name, subject_id), k
    )


def dash_at_risk_by_filter(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    k: int = TOP_AT_RISK,
) -> DataFrame:
    """Return a separately ranked at-risk list for each combination of district and subject filters."""
    at_risk = Warehouse.from_parquet(spark, data_dir, school_year).urgent_rows(
        k, datasets.FILTER_COLUMNS
    )
    return datasets.at_risk_by_filter(at_risk, k)


def dashboard_json(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Write the dashboard's JSON document and return its flattened values."""
    path = f"{target or new_scratch_path(spark, 'dashboard')}/{document.FILE_NAME}"
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    warehouse.compute_once("dim_student")
    document.write_dashboard(warehouse, path)
    return document.flatten_records(document.read_records(spark, path))


def district_dashboards(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Publish a dashboard document per district, with only its own metrics, and return the flattened values."""
    output_dir = target or new_scratch_path(spark, "districts")
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    warehouse.compute_once("dim_student")
    districts.publish_documents(warehouse, output_dir)
    return document.flatten_records(
        districts.read_records(spark, output_dir), "district_name"
    )
