"""Descriptive analysis queries, run against a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.insights import districts, reach, schools, students
from chalkline.rules import SCHOOL_YEAR, years_up_to
from chalkline.session import new_scratch_path
from chalkline.sources.store import Store
from chalkline.sources.tables import read_table, read_tables
from chalkline.warehouse.current import read_all_years, read_year, read_year_with_roster
from chalkline.warehouse.models import Warehouse
from chalkline.warehouse.summaries import get_max_priority_scores


def student_drill(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Pivot each student's three testing windows into columns and add their Spring rank among classmates."""
    roster = read_table(spark, data_dir, "students")
    return students.pivot_window_scores(read_year(spark, data_dir, school_year), roster)


def growth_percentiles(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Rank each student's growth among peers in the same grade and subject with a similar baseline."""
    roster = read_table(spark, data_dir, "students")
    return students.compute_peer_growth_percentiles(
        read_year(spark, data_dir, school_year), roster
    )


def persistent_risk(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR, n_years: int = 3
) -> DataFrame:
    """Find students at risk in a subject for three or more consecutive windows, across school years."""
    return students.find_risk_streaks(
        read_all_years(spark, data_dir), years_up_to(school_year, n_years)
    )


def school_caseloads(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return each school's ten highest-priority at-risk students, aggregated across subjects."""
    warehouse = Warehouse.from_parquet(spark, data_dir, school_year)
    return students.build_caseloads(get_max_priority_scores(*warehouse.star()))


def band_transitions(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Count benchmark category transitions between testing windows, by school and subject."""
    return schools.count_band_transitions(read_year(spark, data_dir, school_year))


def year_over_year(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR, n_years: int = 3
) -> DataFrame:
    """Compute summer change, yearly gain and proficiency by school for students tested in consecutive Springs."""
    return schools.compare_consecutive_springs(
        read_all_years(spark, data_dir), years_up_to(school_year, n_years)
    )


def school_growth_anomalies(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute each school's mean growth and flag outliers relative to other schools."""
    return schools.detect_growth_anomalies(read_year(spark, data_dir, school_year))


def school_rankings(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Rank schools by Spring proficiency, overall and within their district, with Fall proficiency for comparison."""
    return schools.rank_schools(*read_year_with_roster(spark, data_dir, school_year))


def peer_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each school's five most similar schools by grade level and support needs, for fair comparisons."""
    return schools.find_peer_schools(
        *read_tables(spark, data_dir, "students", "schools")
    )


def subgroup_gaps(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute Spring proficiency gaps for the three support subgroups, by district and subject."""
    return districts.compute_proficiency_gaps(
        *read_year_with_roster(spark, data_dir, school_year)
    )


def growth_confidence(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Compute median growth by district and subject, with a 95% confidence interval to separate trends from noise."""
    return districts.median_growth(*read_year_with_roster(spark, data_dir, school_year))


def approx_local_norms(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Estimate local cut scores at the benchmark percentiles for every subject, grade and window."""
    roster = read_table(spark, data_dir, "students")
    return districts.estimate_local_norms(
        read_year(spark, data_dir, school_year), roster
    )


def approx_students_tested(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per district and year, then estimate distinct students tested, including totals."""
    sketches = reach.student_sketches(
        read_all_years(spark, data_dir), read_table(spark, data_dir, "schools")
    )
    store = Store(spark, target or new_scratch_path(spark, "sketches"))
    return reach.estimate_students_tested(store.replace("student_sketches", sketches))
