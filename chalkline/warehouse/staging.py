"""Staging layer: standardize column names and formats in the raw extracts. No deduplication or validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from chalkline import rules
from chalkline.functions.text import title_case
from chalkline.operators.combine import skew_join


def stage_students(students: DataFrame) -> DataFrame:
    """Title-case names, uppercase gender and rename the flag columns, keeping every roster row."""
    return students.select(
        "student_id",
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        "grade_level",
        "school_id",
        upper("gender").alias("gender"),
        col("ell_flag").alias("is_ell"),
        col("iep_flag").alias("has_iep"),
        col("frl_flag").alias("is_frl"),
        "updated_at",
    )


def stage_schools(schools: DataFrame) -> DataFrame:
    return schools.select(
        "school_id", "school_name", "district_id", "district_name", "school_level"
    )


def filter_school_year(results: DataFrame, school_year: str) -> DataFrame:
    """Filter to one school year. Window IDs repeat, so reports would otherwise pair Fall and Spring across years."""
    return results.filter(col("school_year") == school_year)


def join_labels(
    results: DataFrame, windows: DataFrame, subjects: DataFrame
) -> DataFrame:
    return skew_join(
        skew_join(results, subjects, ["subject_id"], "left"),
        windows,
        ["window_id"],
        "left",
    )


def stage_assessments(
    results: DataFrame,
    windows: DataFrame,
    subjects: DataFrame,
    school_year: str = rules.SCHOOL_YEAR,
) -> DataFrame:
    """Return one school year's results with window and subject labels. Unmatched IDs get null labels."""
    return join_labels(
        filter_school_year(results, school_year), windows, subjects
    ).select(
        "result_id",
        "student_id",
        "subject_id",
        "subject_name",
        "window_id",
        "window_label",
        "window_sort",
        "test_date",
        "school_year",
        "scaled_score",
        "percentile_rank",
        "benchmark_category",
    )
