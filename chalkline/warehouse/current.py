"""Current records after resolving duplicates, redeliveries and retests. Most analyses start from these.

Each function prunes unneeded columns before its shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline import rules
from chalkline.functions.exact import to_tenths
from chalkline.functions.scoring import has_valid_score
from chalkline.operators.combine import skew_join
from chalkline.operators.latest import latest, pivot_latest
from chalkline.sources.tables import read_table, read_tables
from chalkline.warehouse.staging import filter_school_year

SEASONS = {"fall": rules.FALL, "winter": rules.WINTER, "spring": rules.SPRING}
_STUDENT_SUBJECT_YEAR_KEY = ("student_id", "subject_id", "school_year")


def union_with_history(results: DataFrame, history: DataFrame) -> DataFrame:
    """Union live and historical results, adding ``is_live`` to break ties in favour of the live feed."""
    return results.withColumn("is_live", lit(True)).unionByName(
        history.withColumn("is_live", lit(False))
    )


def read_year(spark: SparkSession, data_dir: str, school_year: str) -> DataFrame:
    """Read one school year's results from the live feed."""
    return filter_school_year(
        read_table(spark, data_dir, "assessment_results"), school_year
    )


def read_year_with_roster(
    spark: SparkSession, data_dir: str, school_year: str
) -> list[DataFrame]:
    """Read one school year's results along with the students and schools tables."""
    return [
        read_year(spark, data_dir, school_year),
        *read_tables(spark, data_dir, "students", "schools"),
    ]


def read_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_with_history(
        *read_tables(spark, data_dir, "assessment_results", "assessment_history")
    )


def get_recency_columns(results: DataFrame) -> list[str]:
    """Return the ordering columns used to select the latest result during deduplication."""
    return [
        "loaded_at",
        "result_id",
        *(["is_live"] if "is_live" in results.columns else []),
    ]


def current_roster(students: DataFrame, *columns: str) -> DataFrame:
    """Return ``student_id`` and the given columns from each student's latest record."""
    versions = students.select("student_id", "updated_at", *columns)
    return latest(versions, ["student_id"], ["updated_at"]).drop("updated_at")


def get_roster_with_district(
    students: DataFrame, schools: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Return the current roster with ``school_id`` and ``district_id``; ``how="left"`` keeps unmatched students."""
    roster = current_roster(students, "school_id", *columns)
    return skew_join(
        roster, schools.select("school_id", "district_id"), ["school_id"], how
    )


def get_latest_deliveries(results: DataFrame, *columns: str) -> DataFrame:
    """Return ``result_id`` and the given columns from the latest delivery of each result."""
    order_by = [name for name in get_recency_columns(results) if name != "result_id"]
    deliveries = results.select(
        "result_id", *order_by, *(name for name in columns if name not in order_by)
    )
    return latest(deliveries, ["result_id"], order_by).select("result_id", *columns)


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Keep results with a valid score and a non-null student, subject, school year and window."""
    return results.dropna(subset=[*_STUDENT_SUBJECT_YEAR_KEY, "window_id"]).filter(
        has_valid_score()
    )


def get_latest_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid result for each student, subject, school year and window."""
    keys = [*_STUDENT_SUBJECT_YEAR_KEY, "window_id"]
    order_by = get_recency_columns(results)
    return latest(
        filter_valid_results(results).select(*keys, *order_by, *columns), keys, order_by
    ).drop(*order_by)


def get_latest_spring_results(results: DataFrame, *columns: str) -> DataFrame:
    return get_latest_results(
        results.filter(col("window_id") == rules.SPRING), *columns
    )


def pivot_by_season(
    results: DataFrame, seasons: Sequence[str], *columns: str
) -> DataFrame:
    """Pivot to one row per student, subject and school year, with a struct for each of the requested ``SEASONS``.

    Each struct holds the given columns from that window's latest valid result, or is null if there is none.
    """
    window_id = col("window_id")
    season_results = filter_valid_results(results).filter(
        window_id.isin([SEASONS[season] for season in seasons])
    )
    conditions = {season: window_id == SEASONS[season] for season in seasons}
    return pivot_latest(
        season_results,
        _STUDENT_SUBJECT_YEAR_KEY,
        get_recency_columns(results),
        columns,
        conditions,
    )


def standing_growth(results: DataFrame, *columns: str) -> DataFrame:
    """Pair the latest ``fall`` and ``spring`` results where both exist; ``growth_tenths`` is the exact score change."""
    pivoted = pivot_by_season(results, ["fall", "spring"], "scaled_score", *columns)
    growth_tenths = to_tenths("spring.scaled_score") - to_tenths("fall.scaled_score")
    return pivoted.dropna(subset=["fall", "spring"]).withColumn(
        "growth_tenths", growth_tenths
    )
