"""Deduplicate to the latest row per key.

These operators use aggregations rather than ranking windows. Partial aggregation runs before the shuffle, so
a key with a billion rows reaches its reducer as one row per task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, when, xxhash64


def _group_by_hashed_key(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading hash column, so that the sort can compare just eight bytes.

    Aggregates over structs are sort-based, and IDs with a long common prefix are slow to compare.
    """
    return rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    deduplicated = _group_by_hashed_key(rows, keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns, with nulls sorting lowest.

    Null keys are grouped like any other value. Ties are broken by the remaining columns, so task retries are
    deterministic. Every column is shuffled, so select only the required columns first.
    """
    return _pick_row_per_key(rows, keys, order, F.max)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest row per key. See ``latest`` for null handling and tie-breaking."""
    return _pick_row_per_key(rows, keys, order, F.min)


def latest_by_column(
    rows: DataFrame, keys: Sequence[str], recency: Column
) -> DataFrame:
    """Return the latest row per key, allowing column pruning on wide DataFrames. ``recency`` must not be null.

    Each column is aggregated separately, so Spark can prune unused columns all the way down to the scan.
    """
    latest_exprs = [
        max_by(name, recency).alias(name) for name in rows.columns if name not in keys
    ]
    return _group_by_hashed_key(rows, keys).agg(*latest_exprs).select(rows.columns)


def pivot_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key, with a struct per condition holding the latest matching row's ``values``, or null.

    This deduplicates and pivots in a single shuffle.
    """
    row = struct(*order, *values)
    latest_exprs = [
        F.max(when(condition, row)).alias(name)
        for name, condition in conditions.items()
    ]
    return _group_by_hashed_key(rows, keys).agg(*latest_exprs).drop("_hash")
