"""Exact k-nearest-neighbour search for low-dimensional points, using equi-joins on grid cells.

Adjacent points along a Z-order curve give each position a search radius that is guaranteed to contain its
nearest neighbours. Only the cells within that radius are searched, on a grid whose cell width is close to
the radius. Dense regions therefore use fine grids, and sparse regions use coarse ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from chalkline.operators.combine import collect_at_most, skew_join
from chalkline.operators.ranks import top_k_per_group
from chalkline.session import checkpoint

_MAX_GRID_LEVEL = 30


def _euclidean_distance(axes: Sequence[str], other: Column) -> Column:
    return sqrt(sum((col(axis) - other[axis]) ** 2 for axis in axes))


def _z_order(axes: Sequence[str]) -> Column:
    n_axes, n_bits = len(axes), 60 // len(axes)
    coordinates = (
        f"array({', '.join(f'bigint({axis} * {2**n_bits - 1})' for axis in axes)})"
    )
    bit = f"bigint(getbit({coordinates}[i % {n_axes}], int(i DIV {n_axes})))"
    return expr(
        f"aggregate(sequence(0, {n_axes * n_bits - 1}), 0L, (bits, i) -> bits | shiftleft({bit}, i))"
    )


def _search_radii(candidates: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Compute, per position, a ``radius`` containing at least ``k`` candidates and the grid ``level`` to search."""
    z_order_window = (
        Window.partitionBy("stretch").orderBy("z_order").rowsBetween(-4 * k, 4 * k)
    )
    distances = array_sort(
        transform("nearby", lambda other: _euclidean_distance(axes, other))
    )
    radius = (
        coalesce(get(distances, k - 1), lit(math.sqrt(len(axes))))
        + 2.0**-_MAX_GRID_LEVEL
    )
    return (
        candidates.withColumn("z_order", _z_order(axes))
        .repartitionByRange("z_order")
        .withColumn("stretch", spark_partition_id())
        .withColumn("nearby", collect_list(struct(*axes)).over(z_order_window))
        .groupBy(*axes)
        .agg(F.min(radius).alias("radius"))
        .withColumn("level", floor(-log2("radius")).cast("int"))
    )


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``place`` (rank), ``neighbour`` and Euclidean ``distance``.

    Coordinates must be between 0 and 1, and ties are broken by the smaller ``key``. Points at the same position
    share one search, and only their ``k + 1`` smallest keys are candidates, so duplicates add no search cost.
    """

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate * F.pow(lit(2), "level"))

    points = checkpoint(points.select(key, *axes))
    candidates = top_k_per_group(points, k + 1, axes, key).drop("place")
    queries = checkpoint(_search_radii(candidates, axes, k + 1))
    levels = collect_at_most(
        queries.select("level").distinct(), 2 * _MAX_GRID_LEVEL, "grid levels"
    )
    cell_columns = {axis: f"cell_{axis}" for axis in axes}
    for axis, name in cell_columns.items():
        cell_range = sequence(
            to_cell_index(col(axis) - col("radius")),
            to_cell_index(col(axis) + col("radius")),
        )
        queries = queries.withColumn(name, explode(cell_range))
    grid_index = candidates.withColumn(
        "level", explode(lit([row.level for row in levels]).cast("array<int>"))
    )
    grid_index = grid_index.select(
        "level",
        *(to_cell_index(col(axis)).alias(name) for axis, name in cell_columns.items()),
        col(key).alias("neighbour"),
        struct(*axes).alias("position"),
    )
    matches = (
        skew_join(grid_index, queries, ["level", *cell_columns.values()])
        .withColumn("distance", _euclidean_distance(axes, col("position")))
        .filter("distance <= radius")
        .select(*axes, "neighbour", "distance")
    )
    nearest_by_position = (
        top_k_per_group(matches, k + 1, axes, "distance", "neighbour")
        .groupBy(*axes)
        .agg(
            sort_array(collect_list(struct("distance", "neighbour"))).alias("shortlist")
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["neighbour"] != col(key)), 1, k
    )
    return (
        skew_join(points, nearest_by_position, axes)
        .select(key, posexplode(neighbours))
        .selectExpr(key, "pos + 1 AS place", "col.neighbour", "col.distance")
    )
