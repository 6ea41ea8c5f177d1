"""Exact ranks and order statistics that avoid sorting a group's rows in a single task.

``rank().over(Window.partitionBy(group))`` shuffles every row of a group to one task. Here rows are pre-aggregated
to counts per distinct value, and the window runs over those counts only. Scores have at most 15,001 distinct
values, regardless of the number of students.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when, zeroifnull

from chalkline.operators.combine import skew_join
from chalkline.session import checkpoint


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_below": zeroifnull(F.sum("n_equal").over(preceding_frame)),
            "n_total": F.sum("n_equal").over(full_frame),
        }
    )


def distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket_width: float | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with ``n_below``, ``n_equal`` and the group's ``n_total``.

    These three counts exclude nulls; ``n_rows`` is like ``n_equal`` but includes them.

    High-cardinality values, such as means, need a ``bucket_width``. They are then sorted within buckets of
    that width, and only the bucket totals are shuffled to a single task.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("n_equal"), count("*").alias("n_rows")
    )
    if bucket_width is None:
        return _with_cumulative_counts(counts, group_cols, value_col)
    bucket_cols = [*group_cols, "_bucket"]
    counts = counts.withColumn("_bucket", floor(col(value_col) / bucket_width))
    totals = counts.groupBy(*bucket_cols).agg(F.sum("n_equal").alias("n_equal"))
    offsets = _with_cumulative_counts(totals, group_cols, "_bucket").selectExpr(
        *bucket_cols, "n_below AS _offset", "n_total"
    )
    within_bucket = _with_cumulative_counts(counts, bucket_cols, value_col).drop(
        "n_total"
    )
    joined = skew_join(within_bucket, offsets, bucket_cols, nulls_match=True)
    return joined.withColumn("n_below", col("n_below") + col("_offset")).drop(
        "_bucket", "_offset"
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_below``, ``n_equal`` and ``n_total`` for each row's value within its group."""
    df = checkpoint(df)
    return skew_join(
        df,
        distribution(df, group_cols, value_col).drop("n_rows"),
        [*group_cols, value_col],
        nulls_match=True,
    )


def descending_rank() -> Column:
    """Return the descending rank: the number of higher values plus one, so ties share a rank."""
    return col("n_total") - col("n_below") - col("n_equal") + 1


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ``distribution`` to the value at the 1-based ``position`` in ascending order."""
    return F.max(when(col("n_below") < position, col(value_col)))


def median_of(value_col: str) -> Column:
    """Aggregate a ``distribution`` to its median, averaging the middle two values if the count is even."""
    midpoint = (col("n_total") + 1) / 2
    return (
        value_at(value_col, floor(midpoint)) + value_at(value_col, ceil(midpoint))
    ) / 2


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    For ``k`` up to 1,000 Spark applies the limit in every task before the shuffle, so a skewed group shuffles
    at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
