"""District-level and programme-wide analyses. ``results`` holds the raw result records for one school year."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.functions.scoring import has_valid_grade, is_proficient
from chalkline.operators.combine import skew_join
from chalkline.operators.ranks import distribution, median_of, value_at
from chalkline.warehouse import current


def compute_proficiency_gaps(
    results: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Compare Spring proficiency inside and outside each subgroup, excluding students whose flag is null."""
    roster = current.get_roster_with_district(students, schools, *rules.SUPPORT_FLAGS)
    flags = map_from_arrays(
        lit(list(rules.SUBGROUP_FLAGS)), array(*rules.SUPPORT_FLAGS)
    )
    in_subgroup = col("is_in")
    not_in_subgroup = ~col("is_in")
    return (
        skew_join(
            current.get_latest_spring_results(results, "benchmark_category"),
            roster,
            ["student_id"],
        )
        .select("*", explode(flags).alias("subgroup", "is_in"))
        .dropna(subset=["is_in"])
        .groupBy("district_id", "subject_id", "subgroup")
        .agg(
            count_if(in_subgroup).alias("n_in"),
            count_if(not_in_subgroup).alias("n_out"),
            percent(
                count_if(in_subgroup & is_proficient()), count_if(in_subgroup)
            ).alias("pct_in"),
            percent(
                count_if(not_in_subgroup & is_proficient()), count_if(not_in_subgroup)
            ).alias("pct_out"),
        )
        .withColumn("gap", col("pct_out") - col("pct_in"))
    )


def median_growth(
    results: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    confidence: float = 0.95,
    min_sample_size: int = 30,
) -> DataFrame:
    """Compute median growth per district and subject, with a distribution-free confidence interval.

    The number of observations below the true median is binomial with standard deviation ``sqrt(n) / 2``.
    This gives the ranks of the interval bounds directly, without resampling.
    """
    roster = current.get_roster_with_district(students, schools).dropna(
        subset=["district_id"]
    )
    growth = skew_join(current.standing_growth(results), roster, ["student_id"])
    group_cols = ["district_id", "subject_id"]
    n = col("n_total")
    rank_margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(n) / 2
    lower_rank = greatest(floor((n + 1) / 2 - rank_margin), lit(1))
    return (
        distribution(growth, group_cols, "growth_tenths")
        .filter(n >= min_sample_size)
        .groupBy(group_cols)
        .agg(
            F.max(n).alias("n"),
            (median_of("growth_tenths") / 10).alias("median_growth"),
            (value_at("growth_tenths", lower_rank) / 10).alias("ci_low"),
            (value_at("growth_tenths", n + 1 - lower_rank) / 10).alias("ci_high"),
        )
    )


def estimate_local_norms(
    results: DataFrame,
    students: DataFrame,
    percentiles: Sequence[int] = (10, 25, 40, 50, 75, 90),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate the local score at each percentile by subject, grade and window, using mergeable quantile summaries."""
    roster = current.current_roster(students, "grade_level").filter(has_valid_grade())
    cut_scores = percentile_approx(
        "scaled_score", [pct / 100 for pct in percentiles], round(1 / relative_error)
    )
    group_cols = ["subject_id", "grade_level", "window_id"]
    return (
        skew_join(
            current.get_latest_results(results, "scaled_score"), roster, ["student_id"]
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(percentiles)), cut_scores).alias("cuts"),
        )
        .select(*group_cols, "n", explode("cuts").alias("pct", "cut_score"))
        .select(*group_cols, "pct", "n", "cut_score")
    )
