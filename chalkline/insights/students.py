"""Student-level analyses. ``results`` holds raw result records for one school year unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_set,
    count,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    sort_array,
    when,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.functions.scoring import has_valid_grade, is_at_risk
from chalkline.operators.combine import skew_join
from chalkline.operators.ranks import top_k_per_group, descending_rank, with_rank_counts
from chalkline.session import checkpoint
from chalkline.warehouse.current import (
    SEASONS,
    current_roster,
    pivot_by_season,
    standing_growth,
    get_latest_results,
)


def pivot_window_scores(results: DataFrame, students: DataFrame) -> DataFrame:
    """Return Fall, Winter and Spring scores per student and subject, with the Spring rank within school and grade."""
    season_scores = pivot_by_season(
        results, list(SEASONS), "scaled_score", "benchmark_category"
    ).selectExpr(
        "student_id",
        "subject_id",
        *(f"{season}.scaled_score AS {season}_score" for season in SEASONS),
        "coalesce(spring, winter, fall).benchmark_category AS latest_category",
    )
    roster_scores = skew_join(
        season_scores,
        current_roster(students, "school_id", "grade_level"),
        ["student_id"],
    )
    return with_rank_counts(
        roster_scores, ["school_id", "grade_level", "subject_id"], "spring_score"
    ).select(
        "student_id",
        "subject_id",
        "school_id",
        "grade_level",
        *(f"{season}_score" for season in SEASONS),
        "latest_category",
        when(isnotnull("spring_score"), descending_rank()).alias("spring_rank"),
        col("n_total").alias("n_ranked"),
    )


def compute_peer_growth_percentiles(
    results: DataFrame, students: DataFrame, band_width: int = 50
) -> DataFrame:
    """Compute each student's growth percentile among peers with the same grade, subject and Fall score band.

    Ties are assigned their midrank, so every peer group averages 50.
    """
    roster = current_roster(students, "grade_level").filter(has_valid_grade())
    start_band = (floor(col("fall.scaled_score") / band_width) * band_width).cast("int")
    growth = standing_growth(results).select(
        "student_id", "subject_id", start_band.alias("start_band"), "growth_tenths"
    )
    peer_keys = ["subject_id", "grade_level", "start_band"]
    return with_rank_counts(
        skew_join(growth, roster, ["student_id"]), peer_keys, "growth_tenths"
    ).select(
        "student_id",
        *peer_keys,
        (col("growth_tenths") / 10).alias("scaled_growth"),
        col("n_total").alias("n_peers"),
        percent(col("n_below") + col("n_equal") / 2, "n_total").alias(
            "growth_percentile"
        ),
    )


def find_risk_streaks(
    results: DataFrame, school_years: Sequence[str], min_terms: int = 3
) -> DataFrame:
    """Find streaks of consecutive at-risk terms per student and subject across ``school_years``.

    Terms are the main test windows of those years, numbered from 1. A missed test ends a streak.
    """
    terms_per_year = len(rules.MAIN_WINDOWS)
    year = col("school_year")
    window = col("window_id")
    term_results = results.filter(
        year.isin(*school_years) & window.isin(*rules.MAIN_WINDOWS)
    )
    term = (
        array_position(lit(list(school_years)), year) - 1
    ) * terms_per_year + array_position(lit(list(rules.MAIN_WINDOWS)), window)
    group_keys = ["student_id", "subject_id"]
    return (
        get_latest_results(term_results, "scaled_score", "benchmark_category")
        .filter(is_at_risk())
        .withColumn("term", term.cast("int"))
        .withColumn(
            "n_terms_out",
            col("term")
            - row_number().over(Window.partitionBy(group_keys).orderBy("term")),
        )
        .groupBy(*group_keys, "n_terms_out")
        .agg(
            F.min("term").alias("first_term"),
            F.max("term").alias("last_term"),
            count("*").cast("int").alias("n_terms"),
            F.min("scaled_score").alias("lowest_score"),
            (F.max("term") == terms_per_year * len(school_years)).alias("is_ongoing"),
        )
        .filter(col("n_terms") >= min_terms)
        .drop("n_terms_out")
    )


def build_caseloads(priorities: DataFrame, size: int = 10) -> DataFrame:
    """Return each school's top ``size`` at-risk students, ranked by their highest priority score across subjects."""
    students = checkpoint(
        priorities.groupBy("school_id", "student_id").agg(
            F.max("priority_score").alias("priority_score"),
            sort_array(collect_set("subject_id")).alias("subject_ids"),
        )
    )
    sort_order = desc("priority_score"), array_size("subject_ids").desc(), "student_id"
    at_risk_counts = students.groupBy("school_id").agg(count("*").alias("n_at_risk"))
    return (
        top_k_per_group(students, size, ["school_id"], *sort_order)
        .join(at_risk_counts, "school_id")
        .selectExpr(
            "school_id", "place AS caseload_rank", *students.columns[1:], "n_at_risk"
        )
    )
