"""Standalone queries that compute each model from a directory of raw Parquet tables.

Queries that write a table use ``target``, which defaults to a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.rules import SCHOOL_YEAR
from chalkline.session import new_scratch_path
from chalkline.sources.store import Store
from chalkline.sources.tables import publish_view, read_table, read_tables
from chalkline.warehouse import marts, rescoring, staging
from chalkline.warehouse.current import current_roster, read_year
from chalkline.warehouse.models import FACT, Warehouse


def stg_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the roster with cleaned names and flags as the view ``stg_students``."""
    return publish_view(
        staging.stage_students(read_table(spark, data_dir, "students")), "stg_students"
    )


def stg_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the school master data as the view ``stg_schools``."""
    return publish_view(
        staging.stage_schools(read_table(spark, data_dir, "schools")), "stg_schools"
    )


def stg_assessments(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Publish the year's results with window and subject labels as the view ``stg_assessments``."""
    sources = read_tables(
        spark, data_dir, "assessment_results", "benchmark_windows", "subjects"
    )
    return publish_view(
        staging.stage_assessments(*sources, school_year), "stg_assessments"
    )


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student dimension from each student's latest roster record."""
    return marts.student_dimension(
        staging.stage_students(read_table(spark, data_dir, "students"))
    )


def dim_school(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the school dimension, one row per school, and return the stored table."""
    store = Store(spark, target or new_scratch_path(spark, "schools"))
    return store.replace(
        "dim_school", marts.school_dimension(stg_schools(spark, data_dir))
    )


def dim_subject(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return the distinct subjects in the year's results."""
    return Warehouse.from_parquet(spark, data_dir, school_year)["dim_subject"]


def dim_window(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return the distinct testing windows in the year's results."""
    return Warehouse.from_parquet(spark, data_dir, school_year)["dim_window"]


def fct_assessment_results(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Write the year's results with ``school_id`` and proficiency and risk flags, and return the stored table."""
    store = Store(spark, target or new_scratch_path(spark, "fact"))
    return store.replace(
        FACT, Warehouse.from_parquet(spark, data_dir, school_year)[FACT]
    )


def star_join(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Join each reportable result to its school, district, student and window attributes."""
    return Warehouse.from_parquet(spark, data_dir, school_year).wide_fact()


def rpt_proficiency_trends(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute proficiency and risk metrics by school, grade, subject and testing window."""
    return Warehouse.from_parquet(spark, data_dir, school_year)[
        "rpt_proficiency_trends"
    ]


def rpt_student_growth(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute Fall-to-Spring growth and a growth flag for each student and subject."""
    return Warehouse.from_parquet(spark, data_dir, school_year)["rpt_student_growth"]


def rpt_at_risk_cohorts(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return the students at risk in Spring with their priority scores."""
    return Warehouse.from_parquet(spark, data_dir, school_year)["rpt_at_risk_cohorts"]


def percentile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each result using the standard cutoffs and flag whether the supplied category matches."""
    return rescoring.compare_categories(
        read_table(spark, data_dir, "assessment_results")
    )


def norm_percentile(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Score the year's results against the norm for their grade and subject."""
    students, subjects = read_tables(spark, data_dir, "students", "subjects")
    results = read_year(spark, data_dir, school_year)
    return rescoring.score_against_norm(
        results, current_roster(students, "grade_level"), subjects
    )
