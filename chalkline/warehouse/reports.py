"""The three standard reports: proficiency trends, student growth and the at-risk roster.

Results are not deduplicated. A student with several results for one subject and window gets a growth
row for each combination; ``plans.hardened`` builds the same reports from one result per student, subject and window.

``buckets`` is the student bucketing shared by the results and the student dimension, if any.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull

from chalkline import rules
from chalkline.functions.exact import (
    exact_difference,
    rounded_mean_of_tenths,
    rounded_percent,
    rounded_ratio,
)
from chalkline.functions.scoring import growth_flag, is_at_risk, priority_score
from chalkline.operators.buckets import Buckets, get_join_function
from chalkline.operators.combine import union_all
from chalkline.session import checkpoint
from chalkline.warehouse.marts import (
    join_known_schools,
    join_students_to_schools,
    school_tallies,
)
from chalkline.warehouse.tallies import merge_aggregates

# The proficiency report's grouping key, and the same columns plus district and school names in display order.
TREND_KEY = ("school_id", "grade_label", "subject_id", "window_label", "window_sort")
TREND_CELL_COLUMNS = ("district_name", "school_id", "school_name", *TREND_KEY[1:])

STUDENT_SUBJECT_KEY = ("student_id", "subject_id")
_STUDENT_REPORT_COLUMNS = (
    "student_id",
    "student_name",
    "grade_label",
    "district_name",
    "school_name",
    "subject_id",
)


def compute_trend_metrics(aggregates: DataFrame, half_even: bool = False) -> DataFrame:
    """Compute proficiency metrics from one aggregate row per group. Percentages use all results as the denominator."""
    return aggregates.select(
        *TREND_CELL_COLUMNS,
        col("n").alias("n_assessments"),
        rounded_mean_of_tenths("score_tenths", "n_scores", half_even=half_even).alias(
            "avg_scaled_score"
        ),
        rounded_ratio("percentile_sum", "n_percentiles", half_even=half_even).alias(
            "avg_percentile"
        ),
        rounded_percent("n_proficient", "n", half_even).alias("pct_proficient"),
        rounded_percent("n_at_risk", "n", half_even).alias("pct_at_risk"),
    )


def proficiency_trends(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    windows: DataFrame,
    half_even: bool = False,
    buckets: Buckets | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, mean score and percentile, and percent proficient and at risk, grouped by ``TREND_KEY``.

    To reuse precomputed ``result_tallies``, pass them as ``tallies``. They must be grouped by at least the
    report's key and ``window_id``.
    """
    if tallies is None:
        aggregates = school_tallies(
            results, dim_student, dim_school, windows, TREND_KEY, buckets
        )
    else:
        aggregates = join_known_schools(
            merge_aggregates(tallies.dropna(subset=["window_id"]), TREND_KEY),
            dim_school,
        )
    return compute_trend_metrics(aggregates, half_even)


def _select_window_results(
    results: DataFrame, window_id: str, season: str
) -> DataFrame:
    return results.filter(col("window_id") == window_id).selectExpr(
        *STUDENT_SUBJECT_KEY,
        f"scaled_score AS {season}_score",
        f"percentile_rank AS {season}_pr",
        f"benchmark_category AS {season}_band",
    )


def student_growth(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    cuts: rules.GrowthCutoffs = rules.GrowthCutoffs(),
    period: rules.GrowthPeriod = rules.GrowthPeriod(),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Compute the Fall-to-Spring change in score and percentile per student and subject, with a growth flag.

    Results are joined to the roster before the self-join. This drops placeholder student IDs, which any number of
    unidentified results can share, before they can cause a row explosion.
    """
    students = join_students_to_schools(dim_student, dim_school)
    join = get_join_function(buckets)
    spring_results = join(
        _select_window_results(results, period.latest, "spring"),
        students,
        ["student_id"],
    )
    paired = join(
        spring_results,
        _select_window_results(results, period.baseline, "fall"),
        STUDENT_SUBJECT_KEY,
    )
    return paired.withColumn(
        "scaled_growth", exact_difference("spring_score", "fall_score")
    ).select(
        *_STUDENT_REPORT_COLUMNS,
        "fall_score",
        "spring_score",
        "scaled_growth",
        (col("spring_pr") - col("fall_pr")).alias("percentile_change"),
        "fall_band",
        "spring_band",
        growth_flag("scaled_growth", cuts).alias("growth_flag"),
    )


def join_student_attributes(
    results: DataFrame, students: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Join results to ``students`` (already joined to schools), keeping the columns the at-risk roster needs."""
    facts = results.select(
        *STUDENT_SUBJECT_KEY,
        "window_id",
        "scaled_score",
        "percentile_rank",
        "benchmark_category",
    )
    attributes = students.select(
        *_STUDENT_REPORT_COLUMNS[:-1], "is_ell", "has_iep", "is_frl", "has_support_need"
    )
    return get_join_function(buckets)(facts, attributes, ["student_id"])


def add_growth_and_priority(
    at_risk_results: DataFrame,
    cohort_results: DataFrame,
    cuts: rules.GrowthCutoffs,
    points: rules.PriorityPoints,
    period: rules.GrowthPeriod,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build at-risk roster rows by adding growth and a priority score to at-risk Spring results.

    ``at_risk_results`` must have the columns from ``join_student_attributes``. ``cohort_results`` holds all Fall
    and Spring results for the same students and subjects.

    Keys with no Fall/Spring pair get one null growth row, so every join can be an inner join, for which Spark can
    split skewed partitions on both sides. A left join would send all pairs for a hot student key to one task.
    """
    pairs = get_join_function(buckets)(
        _select_window_results(cohort_results, period.latest, "spring"),
        _select_window_results(cohort_results, period.baseline, "fall"),
        STUDENT_SUBJECT_KEY,
    )
    pairs = pairs.select(
        *STUDENT_SUBJECT_KEY,
        exact_difference("spring_score", "fall_score").alias("scaled_growth"),
    )
    has_baseline = bool_or(
        (col("window_id") == period.baseline) & isnotnull("subject_id")
    )
    unpaired = (
        cohort_results.groupBy(*STUDENT_SUBJECT_KEY)
        .agg(has_baseline.alias("can_pair"))
        .filter("NOT can_pair")
        .drop("can_pair")
    )
    growth = union_all(
        [pairs.withColumn("growth_flag", growth_flag("scaled_growth", cuts)), unpaired]
    )
    return get_join_function(buckets)(
        growth, at_risk_results, STUDENT_SUBJECT_KEY, nulls_match=True
    ).select(
        *_STUDENT_REPORT_COLUMNS,
        col("scaled_score").alias("spring_score"),
        col("percentile_rank").alias("spring_pr"),
        "benchmark_category",
        "scaled_growth",
        "growth_flag",
        "is_ell",
        "has_iep",
        "is_frl",
        priority_score(
            "percentile_rank", "scaled_growth", "has_support_need", points
        ).alias("priority_score"),
    )


def at_risk_roster(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    cuts: rules.GrowthCutoffs = rules.GrowthCutoffs(),
    points: rules.PriorityPoints = rules.PriorityPoints(),
    period: rules.GrowthPeriod = rules.GrowthPeriod(),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return Spring results in an intervention band, with the student's growth, if any, and a priority score.

    The student roster is joined once, and only at-risk students' results are paired.
    """
    is_spring_at_risk = (col("window_id") == period.latest) & is_at_risk()
    at_risk_keys = (
        results.filter(is_spring_at_risk).select(*STUDENT_SUBJECT_KEY).distinct()
    )
    period_results = results.filter(
        col("window_id").isin(period.baseline, period.latest)
    )
    cohort_results = get_join_function(buckets)(
        period_results, at_risk_keys, STUDENT_SUBJECT_KEY, "semi", nulls_match=True
    )
    cohort_results = join_student_attributes(
        cohort_results, join_students_to_schools(dim_student, dim_school), buckets
    )
    cohort_results = (
        buckets.keep(cohort_results, "at_risk")
        if buckets
        else checkpoint(cohort_results)
    )
    return add_growth_and_priority(
        cohort_results.filter(is_spring_at_risk),
        cohort_results,
        cuts,
        points,
        period,
        buckets,
    )
