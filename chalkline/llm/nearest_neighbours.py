"""Approximate maximum inner product search (MIPS) using a k-means tree with a calibrated search width.

1. The tree is fitted on a bounded sample and broadcast, and every vector is stored with its leaf.
2. A bounded sample of the queries is searched by brute force. The number of leaves visited per query is increased
   until those queries reach the target recall.
3. Leaves are packed into shards of bounded size, with oversized leaves split across several. Each query is routed once
   to each shard containing a leaf it visits, and hot shards are searched by multiple tasks.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    inline,
    lit,
    size,
    xxhash64,
)

from chalkline.llm.arrays import list_array, lengths_to_offsets, concat_ranges, spans
from chalkline.llm.frames import bounded_sample, get_shuffle_partitions
from chalkline.llm.kmeans_tree import KMeansTree
from chalkline.llm.tiles import cogroup_tiles
from chalkline.llm.workers import prepare_workers
from chalkline.operators.combine import create_literal_df
from chalkline.operators.ranks import top_k_per_group
from chalkline.session import scratch_table

SCORES_PER_BATCH = 2**20
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
CANDIDATES_SCHEMA = (
    "query_id long, hits array<struct<vec_id long, leaf int, score double>>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized ``rows`` table of ``id``, ``vector`` and ``leaf``, with its ``tree`` (None if there are no rows)."""

    rows: DataFrame
    tree: Broadcast | None
    dimension: int


def _get_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncating or zero-padding each to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    clipped_lengths = np.minimum(lengths, dimension)
    matrix[np.arange(dimension) < clipped_lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def build_index(
    vectors: DataFrame,
    sample_size: int = 32_768,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index all valid rows using a k-means tree fitted on at most ``sample_size`` of them.

    A row is dropped if its id is null, or its vector is null, all zeros, or contains a null or non-finite value.
    Short vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    valid_df = scratch_table(_get_valid_vectors(vectors, key, vector), "vectors")
    dimension = valid_df.agg(F.max(size("vector"))).first()[0]
    if dimension is None:
        return VectorIndex(valid_df.withColumn("leaf", lit(0)), None, 0)
    sample = (
        bounded_sample(valid_df, sample_size, "id").toArrow()["vector"].combine_chunks()
    )
    tree = spark.sparkContext.broadcast(KMeansTree(_to_matrix(sample, dimension)))

    @arrow_udf("int")
    def assign_leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaves_of(_to_matrix(batch, dimension)))

    return VectorIndex(
        scratch_table(valid_df.withColumn("leaf", assign_leaf("vector")), "index"),
        tree,
        dimension,
    )


def _find_top_k_candidates(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches in ``rows``, restricted to its ``leaves`` if that column is present.

    Candidates are selected by matrix multiplication, then rescored with a fixed summation order so that identical
    vectors tie exactly, regardless of their position.
    """
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    matrix = _to_matrix(rows["vector"], dimension)
    components = matrix.T.copy()
    batch_size = max(1, SCORES_PER_BATCH // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_matrix, is_eligible = (
            _to_matrix(batch["vector"], dimension),
            batch["id"].to_numpy()[:, None] != ids,
        )
        if "leaves" in batch.column_names:
            is_eligible &= [
                np.isin(leaves, visited.values.to_numpy(), kind="table")
                for visited in batch["leaves"]
            ]
        eligible_idx = np.flatnonzero(is_eligible.any(axis=0))
        if not len(eligible_idx):
            continue
        approx_scores = np.where(
            is_eligible[:, eligible_idx],
            query_matrix @ components[:, eligible_idx],
            -np.inf,
        )
        effective_k = min(k, len(eligible_idx))
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(matrix).max()
        threshold = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & is_eligible[:, eligible_idx]
        )
        row_idx = eligible_idx[row_idx]
        scores = sum(
            q[query_idx] * v[row_idx]
            for q, v in zip(query_matrix.T, components, strict=True)
        )
        n_found = np.bincount(query_idx, minlength=len(batch))
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            concat_ranges(lengths_to_offsets(n_found)[:-1], np.minimum(n_found, k))
        ]
        hits = pa.record_batch(
            {
                "vec_id": ids[row_idx[top_k]],
                "leaf": leaves[row_idx[top_k]],
                "score": scores[top_k],
            }
        )
        hits = list_array(
            hits.to_struct_array(), lengths_to_offsets(np.minimum(n_found, k))
        )
        yield pa.record_batch({"query_id": batch["id"], "hits": hits})


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    hits = candidates.select("query_id", inline("hits"))
    return top_k_per_group(
        hits, k, ["query_id"], desc("score"), "vec_id"
    ).withColumnRenamed("place", "rank")


def calibrate(index: VectorIndex, probes: pa.Table, k: int, recall: float) -> int:
    """Return how many leaves to visit so that recall on ``probes``, minus two standard errors, reaches ``recall``."""
    tree = index.tree.value
    dimension = index.dimension
    broadcast_probes = index.rows.sparkSession.sparkContext.broadcast(
        probes.combine_chunks().to_batches()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for queries in broadcast_probes.value:
                yield from _find_top_k_candidates(queries, rows, k, dimension)

    ground_truth = _rank_candidates(
        index.rows.mapInArrow(search_brute_force, CANDIDATES_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    vectors = dict(
        zip(
            probes["id"].to_pylist(),
            _to_matrix(probes["vector"].combine_chunks(), dimension),
            strict=True,
        )
    )
    leaf_ranks = [
        np.argsort(list(tree.best_bins(vectors[probe])))[leaves]
        for probe, leaves in sorted(true_leaves.items())
    ]
    n_visits = 1
    while leaf_ranks and n_visits < tree.n_leaves:
        recalls = np.array([np.mean(ranks < n_visits) for ranks in leaf_ranks])
        # Use the binomial variance as a lower bound, since perfect recall on a small sample is weak evidence.
        variance = max(recalls.var(), recall * (1 - recall) / k)
        if recalls.mean() - 2 * math.sqrt(variance / len(recalls)) >= recall:
            break
        n_visits = math.ceil(1.1 * n_visits)
    return min(n_visits, tree.n_leaves)


def _assign_leaves_to_shards(
    index: VectorIndex, shard_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's row count, first shard and shard count."""
    sizes = np.zeros(index.tree.value.n_leaves, np.int64)
    leaf_counts = index.rows.groupBy("leaf").count().toArrow()
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    first_shard = np.zeros_like(sizes)
    shard_counts = -(-sizes // shard_rows)
    n_shards = 0
    for leaf_span in spans(sizes, shard_rows):
        first_shard[leaf_span] = n_shards
        n_shards += shard_counts[leaf_span].max()
    return sizes, first_shard, shard_counts


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_probes: int = 256,
    shard_rows: int = 16_384,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products, with ties broken by smallest id. Self-matches by id are excluded.
    A query gets fewer than ``k`` rows only if the index has no more. Queries are validated like indexed rows, and other
    columns are ignored. ``n_probes`` is the maximum number of queries sampled to calibrate ``recall``.
    """
    spark = queries.sparkSession
    tree = index.tree
    dimension = index.dimension
    if tree is None:
        return create_literal_df(spark, [], NEIGHBOURS_SCHEMA)
    queries = scratch_table(_get_valid_vectors(queries, key, vector), "queries")
    n_visits = calibrate(
        index, bounded_sample(queries, n_probes, "id").toArrow(), k, recall
    )
    sizes, first_shard, shard_counts = _assign_leaves_to_shards(index, shard_rows)

    def route_query(query: np.ndarray) -> list[dict]:
        bins = tree.value.best_bins(query)
        leaves = list(itertools.islice(bins, n_visits))
        while sizes[leaves].sum() <= k and (leaf := next(bins, None)) is not None:
            leaves.append(leaf)
        shards, leaves = concat_ranges(
            first_shard[leaves], shard_counts[leaves]
        ), np.repeat(leaves, shard_counts[leaves])
        return [
            {"shard": shard, "leaves": leaves[shards == shard].tolist()}
            for shard in np.unique(shards)
        ]

    @arrow_udf("array<struct<shard: long, leaves: array<int>>>")
    def route_batch(batch: pa.Array) -> pa.Array:
        route_type = pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
        return pa.array(
            map(route_query, _to_matrix(batch, dimension)), pa.list_(route_type)
        )

    @arrow_udf("long")
    def assign_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            first_shard[leaves.to_numpy()]
            + hashes.to_numpy() % shard_counts[leaves.to_numpy()]
        )

    def search_tile(rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        (rows,), (tile_queries,) = (
            rows.combine_chunks().to_batches(),
            tile_queries.combine_chunks().to_batches(),
        )
        results = list(_find_top_k_candidates(tile_queries, rows, k, dimension))
        return pa.Table.from_batches(results) if results else pa.table({})

    # Queries are small but compute-heavy, so repartition for parallelism regardless of file size.
    queries = queries.repartition(get_shuffle_partitions(queries), "id")
    routed_queries = scratch_table(
        queries.select("id", "vector", inline(route_batch("vector"))), "visits"
    )
    sharded_index = index.rows.withColumn("shard", assign_shard("leaf", xxhash64("id")))
    candidates = cogroup_tiles(
        sharded_index, routed_queries, lit(1), max(shard_rows // 16, 1)
    ).applyInArrow(search_tile, CANDIDATES_SCHEMA)
    return _rank_candidates(candidates, k).select("query_id", "rank", "vec_id", "score")
