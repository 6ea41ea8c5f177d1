"""Training and scoring data for the Spring models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chalkline.functions.scoring import (
    has_valid_category,
    has_valid_percentile,
    is_at_risk,
)
from chalkline.warehouse.current import SEASONS, pivot_by_season


def build_yearly_cases(results: DataFrame) -> DataFrame:
    """Pivot results to one row per student, subject and school year.

    Each season gets ``_score``, ``_percentile`` and ``_at_risk`` columns. Missing or invalid values are null.
    """
    columns = []
    for season in SEASONS:
        percentile = col(f"{season}.percentile_rank")
        category = col(f"{season}.benchmark_category")
        columns += [
            col(f"{season}.scaled_score").alias(f"{season}_score"),
            when(has_valid_percentile(percentile), percentile).alias(
                f"{season}_percentile"
            ),
            when(has_valid_category(category), is_at_risk(category)).alias(
                f"{season}_at_risk"
            ),
        ]
    pivoted = pivot_by_season(
        results, list(SEASONS), "scaled_score", "percentile_rank", "benchmark_category"
    )
    return pivoted.select("student_id", "subject_id", "school_year", *columns)
