"""The programme's validation and scoring rules for results, as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from chalkline import rules
from chalkline.functions.exact import ColumnOrName, as_column


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def has_valid_score() -> Column:
    return col("scaled_score").between(*rules.SCORE_RANGE)


def has_valid_percentile(percentile: ColumnOrName = "percentile_rank") -> Column:
    return as_column(percentile).between(*rules.PERCENTILE_RANGE)


def has_valid_grade() -> Column:
    return col("grade_level").between(*rules.GRADE_RANGE)


def has_valid_category(category: ColumnOrName = "benchmark_category") -> Column:
    return as_column(category).isin(*rules.CATEGORIES)


def is_proficient(category: ColumnOrName = "benchmark_category") -> Column:
    return as_column(category) == rules.PROFICIENT


def is_at_risk(category: ColumnOrName = "benchmark_category") -> Column:
    return as_column(category).isin(*rules.AT_RISK_CATEGORIES)


def _bucket_by_thresholds(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    branches = [
        when(value >= threshold, label) for label, threshold in thresholds.items()
    ]
    return coalesce(*branches, lit(default))


def categorize_percentile(
    percentile: ColumnOrName, cutoffs: rules.BandCuts = rules.BandCuts()
) -> Column:
    """Return the benchmark category for a percentile, or null if the percentile is null."""
    percentile = as_column(percentile)
    category = _bucket_by_thresholds(
        percentile, cutoffs.floors(), rules.URGENT_INTERVENTION
    )
    return when(percentile.isNotNull(), category)


def growth_flag(
    growth: ColumnOrName, cutoffs: rules.GrowthCutoffs = rules.GrowthCutoffs()
) -> Column:
    """Return the growth flag for a score change. Null growth meets no threshold and defaults to declining."""
    return _bucket_by_thresholds(as_column(growth), cutoffs.floors(), rules.DECLINING)


def priority_score(
    percentile: ColumnOrName,
    growth: ColumnOrName,
    has_support_need: ColumnOrName,
    points: rules.PriorityPoints = rules.PriorityPoints(),
) -> Column:
    """Compute an at-risk student's intervention priority score. Null inputs contribute no points."""
    return (
        greatest(points.target_percentile - as_column(percentile), lit(0))
        + when(as_column(growth) < 0, points.decline).otherwise(0)
        + when(as_column(has_support_need), points.support_need).otherwise(0)
    )
