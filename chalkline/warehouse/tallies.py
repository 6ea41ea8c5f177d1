"""Partial aggregates: the integer counts and sums from which all proficiency metrics are derived.

The measures are additive, so they can be merged in any order and rolled up to any grain. One pass over the results
serves all reports, and stored aggregates can be updated with late-arriving results without rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, negative, zeroifnull

from chalkline.functions.exact import mean_of_tenths, percent, to_tenths
from chalkline.functions.scoring import is_at_risk, is_proficient, is_true

MEASURES = (
    "n",
    "n_proficient",
    "n_at_risk",
    "n_scores",
    "score_tenths",
    "n_percentiles",
    "percentile_sum",
)


def to_partial_aggregates(results: DataFrame) -> DataFrame:
    """Convert each result to a partial aggregate. ``percentile_rank`` may be omitted if its mean is not needed."""
    percentile = (
        col("percentile_rank") if "percentile_rank" in results.columns else lit(None)
    )
    measures = {
        "n": lit(1),
        "n_proficient": is_true(is_proficient()),
        "n_at_risk": is_true(is_at_risk()),
        "n_scores": isnotnull("scaled_score"),
        "n_percentiles": isnotnull(percentile),
        "percentile_sum": zeroifnull(percentile),
    }
    bigint_measures = {name: value.cast("bigint") for name, value in measures.items()}
    return results.withColumns(
        bigint_measures | {"score_tenths": zeroifnull(to_tenths("scaled_score"))}
    )


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in measures]


def merge_aggregates(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per key. Null keys are grouped like any other value."""
    return aggregates.groupBy(*keys).agg(*sum_measures())


def negate_aggregates(aggregates: DataFrame) -> DataFrame:
    """Negate every measure, so that merging the output retracts the original aggregates."""
    return aggregates.withColumns({name: negative(name) for name in MEASURES})


def unrounded_metrics() -> list[Column]:
    return [
        col("n"),
        percent("n_proficient", "n").alias("pct_proficient"),
        percent("n_at_risk", "n").alias("pct_at_risk"),
        mean_of_tenths("score_tenths", "n_scores").alias("avg_scaled_score"),
    ]
