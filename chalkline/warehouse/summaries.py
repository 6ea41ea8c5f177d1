"""Exact summaries of the growth report and the at-risk roster, computed without materializing either.

Both reports join every Fall result to every Spring result per student and subject, so their size is quadratic in
the number of results per key. Counts, means and top-k rows can be computed without that join fan-out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from chalkline import rules
from chalkline.functions.exact import to_tenths
from chalkline.functions.scoring import is_at_risk, priority_score
from chalkline.operators.combine import skew_join, union_all
from chalkline.operators.ranks import top_k_per_group
from chalkline.session import checkpoint
from chalkline.warehouse.marts import join_students_to_schools
from chalkline.warehouse.reports import (
    STUDENT_SUBJECT_KEY,
    add_growth_and_priority,
    join_student_attributes,
)
from chalkline.warehouse.tallies import sum_measures

# Maps each growth flag except the lowest to the measure counting pairs at or above its threshold.
GROWTH_THRESHOLD_COLUMNS = {
    rules.STRONG_GROWTH: "n_reaching_strong",
    rules.ON_TRACK: "n_reaching_on_track",
    rules.FLAT: "n_reaching_flat",
}
GROWTH_MEASURES = (
    "n_pairs",
    "n_changes",
    "change_tenths",
    *GROWTH_THRESHOLD_COLUMNS.values(),
)


def _period_window_filters(period: rules.GrowthPeriod) -> tuple[Column, Column]:
    return col("window_id") == period.baseline, col("window_id") == period.latest


def growth_tallies(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    cutoffs: rules.GrowthCutoffs = rules.GrowthCutoffs(),
    period: rules.GrowthPeriod = rules.GrowthPeriod(),
) -> DataFrame:
    """Compute the growth report's ``GROWTH_MEASURES`` by ``district_name`` and ``subject_id``.

    Results are pre-aggregated by distinct score. The number of Fall results at least 30 points below a Spring
    score, for example, is then a running sum over a range frame ending 30 points below that score.
    """
    in_fall, in_spring = _period_window_filters(period)
    score_counts = (
        results.filter(in_fall | in_spring)
        .dropna(subset=list(STUDENT_SUBJECT_KEY))
        .groupBy(*STUDENT_SUBJECT_KEY, to_tenths("scaled_score").alias("score"))
        .agg(count_if(in_fall).alias("n_fall"), count_if(in_spring).alias("n_spring"))
    )
    score = col("score")
    n_scored_fall = when(score.isNotNull(), col("n_fall"))
    n_scored_spring = when(score.isNotNull(), col("n_spring"))
    score_window = Window.partitionBy(*STUDENT_SUBJECT_KEY).orderBy("score")
    full_window = score_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_baselines = F.sum(n_scored_fall).over(full_window)
    measures = {
        "n_pairs": col("n_spring") * F.sum("n_fall").over(full_window),
        "n_changes": n_scored_spring * n_baselines,
        "change_tenths": n_scored_spring
        * (score * n_baselines - F.sum(score * n_scored_fall).over(full_window)),
    }
    for flag, min_growth in cutoffs.floors().items():
        threshold_window = score_window.rangeBetween(
            Window.unboundedPreceding, -math.ceil(round(min_growth * 10, 6))
        )
        measures[GROWTH_THRESHOLD_COLUMNS[flag]] = n_scored_spring * F.sum(
            n_scored_fall
        ).over(threshold_window)
    pair_measures = score_counts.withColumns(
        {name: zeroifnull(measure) for name, measure in measures.items()}
    )
    with_students = skew_join(
        pair_measures.filter("n_pairs > 0"), dim_student, ["student_id"]
    )
    by_school = with_students.groupBy("school_id", "subject_id").agg(
        *sum_measures(GROWTH_MEASURES)
    )
    with_districts = skew_join(by_school, dim_school, ["school_id"])
    return with_districts.groupBy("district_name", "subject_id").agg(
        *sum_measures(GROWTH_MEASURES)
    )


def aggregate_growth_report(growth_report: DataFrame) -> DataFrame:
    """Compute the same aggregates as ``growth_tallies`` from an existing growth report."""
    flags = list(GROWTH_THRESHOLD_COLUMNS)
    flag = col("growth_flag")
    return growth_report.groupBy("district_name", "subject_id").agg(
        count("*").alias("n_pairs"),
        count("scaled_growth").alias("n_changes"),
        zeroifnull(F.sum(to_tenths("scaled_growth"))).alias("change_tenths"),
        *(
            count_if(flag.isin(flags[:n])).alias(name)
            for n, name in enumerate(GROWTH_THRESHOLD_COLUMNS.values(), start=1)
        ),
    )


def roster_order() -> list[Column]:
    """Return the at-risk roster's sort order: descending priority, then student, subject and result values."""
    tie_breakers = [
        *STUDENT_SUBJECT_KEY,
        "spring_score",
        "spring_pr",
        "benchmark_category",
        "scaled_growth",
    ]
    return [desc("priority_score"), *map(asc_nulls_last, tie_breakers)]


def get_top_at_risk(roster: DataFrame, k: int = rules.TOP_AT_RISK) -> DataFrame:
    """Return the top ``k`` rows of an at-risk roster in priority order."""
    return roster.orderBy(roster_order()).limit(k)


def get_max_priority_scores(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    points: rules.PriorityPoints = rules.PriorityPoints(),
    period: rules.GrowthPeriod = rules.GrowthPeriod(),
) -> DataFrame:
    """Return the maximum ``priority_score`` for each student and subject on the at-risk roster.

    The maximum combines the lowest percentile with the minimum growth (lowest Spring score minus highest Fall
    score). The output includes the student attributes.
    """
    in_fall, in_spring = _period_window_filters(period)
    at_risk_in_spring = in_spring & is_at_risk()
    score = col("scaled_score")
    min_growth = F.min(when(in_spring, score)) - F.max(when(in_fall, score))
    at_risk_minimums = (
        results.filter(in_fall | in_spring)
        .groupBy(*STUDENT_SUBJECT_KEY)
        .agg(
            bool_or(at_risk_in_spring).alias("is_flagged"),
            F.min(when(at_risk_in_spring, col("percentile_rank"))).alias(
                "lowest_percentile"
            ),
            when(isnotnull("subject_id"), min_growth).alias("lowest_growth"),
        )
        .filter("is_flagged")
    )
    priority = priority_score(
        "lowest_percentile", "lowest_growth", "has_support_need", points
    )
    return skew_join(
        at_risk_minimums,
        join_students_to_schools(dim_student, dim_school),
        ["student_id"],
    ).select(
        *dim_student.columns,
        "district_name",
        "school_name",
        "subject_id",
        priority.alias("priority_score"),
    )


def urgent_rows(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    k: int = rules.TOP_AT_RISK,
    group_cols: Sequence[str] = (),
    cutoffs: rules.GrowthCutoffs = rules.GrowthCutoffs(),
    points: rules.PriorityPoints = rules.PriorityPoints(),
    period: rules.GrowthPeriod = rules.GrowthPeriod(),
) -> DataFrame:
    """Return a subset of the at-risk roster that includes the top ``k`` rows of each ``group_cols`` group.

    Those rows come from the ``k`` highest-priority student-subject keys and, within each key, pair its top ``k``
    at-risk results with its ``k`` lowest growth values. The roster is built for these candidates only.
    """
    in_fall, in_spring = _period_window_filters(period)
    ordering = [desc("priority_score"), *map(asc_nulls_last, STUDENT_SUBJECT_KEY)]
    priorities = get_max_priority_scores(
        results, dim_student, dim_school, points, period
    )
    top_priorities = checkpoint(
        top_k_per_group(priorities, k, group_cols, *ordering)
        if group_cols
        else priorities.orderBy(ordering).limit(k)
    )
    students = top_priorities.drop("subject_id", "priority_score", "place").distinct()
    top_keys = top_priorities.select(*STUDENT_SUBJECT_KEY)
    candidates = checkpoint(
        skew_join(
            results.filter(in_fall | in_spring),
            top_keys,
            STUDENT_SUBJECT_KEY,
            "semi",
            nulls_match=True,
        )
    )

    extreme_scores = (
        top_k_per_group(
            candidates.filter(in_window), k, STUDENT_SUBJECT_KEY, order
        ).withColumn("window_id", lit(window_id))
        for window_id, in_window, order in [
            (rules.FALL, in_fall, desc_nulls_last("scaled_score")),
            (rules.SPRING, in_spring, asc_nulls_last("scaled_score")),
        ]
    )
    at_risk_results = top_k_per_group(
        candidates.filter(in_spring & is_at_risk()),
        k,
        STUDENT_SUBJECT_KEY,
        least("percentile_rank", lit(points.target_percentile)),
        *map(asc_nulls_last, ["scaled_score", "percentile_rank", "benchmark_category"]),
    )
    at_risk_results = join_student_attributes(at_risk_results, students)
    return add_growth_and_priority(
        at_risk_results,
        union_all(extreme_scores),
        cutoffs,
        points,
        rules.GrowthPeriod(),
    )
