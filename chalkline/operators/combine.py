"""Helpers for combining DataFrames: unions, skew-tolerant joins and small literal DataFrames."""

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    from_json,
    inline,
    isnull,
    lit,
)
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join like ``rows.join(other, on, how)``, tolerating a skewed join key in ``rows``.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle. A
    side that was just grouped by the key doesn't: its partitioning is reused, and the hot key silently stays
    in one task. Null-safe equality hashes the key differently, which forces a new shuffle on both sides.
    Spark still uses a broadcast join whenever a side is below the broadcast threshold.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; ``where`` is an additional join condition. Only an
    inner join is split on both sides, so for the other join types ``other`` must have few rows per key.
    """
    if not nulls_match:
        other = other.dropna(subset=list(on))
        if how in ("inner", "semi"):
            rows = rows.dropna(subset=list(on))
    renamed = {key: f"{key}_{uuid.uuid4().hex[:8]}" for key in on}
    conditions = [equal_null(key, alias) for key, alias in renamed.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def filter_by_keys(
    table: DataFrame, keys: DataFrame, max_pushdown_keys: int = 1000
) -> DataFrame:
    """Filter a stored table by ``keys``, a single-column DataFrame of distinct values. Matching is null-safe.

    Up to ``max_pushdown_keys`` values are pushed down to the scan, which skips non-matching pages in sorted
    files. Larger key sets fall back to a semi join.
    """
    (key,), values = keys.columns, [
        value for (value,) in keys.limit(max_pushdown_keys + 1).collect()
    ]
    if len(values) > max_pushdown_keys:
        return skew_join(table, keys, [key], "semi", nulls_match=True)
    matches_key = col(key).isin([value for value in values if value is not None])
    return table.filter(matches_key | isnull(key) if None in values else matches_key)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, max_broadcast_keys: int = 500_000
) -> DataFrame:
    """Apply ``filter_by_keys`` unless it would need a shuffle. The caller must still match the keys itself."""
    return (
        table
        if keys.count() > max_broadcast_keys
        else filter_by_keys(table, broadcast(keys.distinct()))
    )


def exclude_keys(aggregated: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``aggregated`` whose key is not among the distinct ``keys``.

    Uses an outer join because Spark would push an anti join below the aggregate, where the data is still skewed.
    """
    joined = aggregated.join(
        keys.withColumn("_is_listed", lit(True)), keys.columns, "left"
    )
    return joined.filter("_is_listed IS NULL").select(aggregated.columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, that can be evaluated without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records), ArrayType(schema)))
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected
