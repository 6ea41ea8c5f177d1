"""Cogroup queries with index shards, using salting to bound task size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from chalkline.llm.frames import join_narrow_table, narrow_table


def cogroup_tiles(
    index_rows: DataFrame, queries: DataFrame, weight: Column, limit: int
) -> PandasCogroupedOps:
    """Cogroup index rows and queries by ``shard``, in tiles with a total query ``weight`` of about ``limit``.

    Index shards must already be bounded in size. Queries may be skewed: they are salted into tiles by the hash of
    their ``id``, and the shard is replicated to each tile. Shards with no queries are dropped.
    """
    n_tiles = queries.groupBy("shard").agg(ceil(F.sum(weight) / limit).alias("n_tiles"))
    n_tiles = narrow_table(n_tiles, "tiles")
    tile_ids = explode(sequence(lit(0).cast("long"), col("n_tiles") - 1))
    index_rows = join_narrow_table(index_rows, n_tiles, ["shard"]).withColumn(
        "tile", tile_ids
    )
    queries = join_narrow_table(queries, n_tiles, ["shard"]).withColumn(
        "tile", pmod(xxhash64("id"), "n_tiles")
    )
    # Re-alias the columns: Spark rejects a cogroup of two DataFrames that share a column's lineage.
    index_rows = index_rows.toDF(*index_rows.columns)
    return index_rows.groupBy("shard", "tile").cogroup(queries.groupBy("shard", "tile"))
