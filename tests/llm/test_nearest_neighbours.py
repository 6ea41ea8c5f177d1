import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chalkline.llm import queries
from chalkline.llm.nearest_neighbours import build_index, calibrate, search
from tests.llm.corpus import stored
from tests.support import frame, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, matrix, query_ids, k):
    scores = matrix[query_ids].astype(float) @ matrix.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query_id, int(vec_id))
        for query_id, row in zip(query_ids, scores, strict=True)
        for vec_id in np.argsort(-row)[:k]
    }
    assert [(query_id, rank) for query_id, rank, _, _ in results] == [
        (q, r) for q in query_ids for r in range(1, k + 1)
    ]
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            scores[query_ids.index(query_id), vec_id], rel=1e-12, abs=1e-12
        )
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_query_meets_recall_target(spark, medium_dir):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                stored(medium_dir, "embeddings"), key=lambda r: r["vec_id"]
            )
        ]
    )
    results = collect_sorted_rows(queries.similar_embeddings(spark, medium_dir))
    assert compute_recall(results, matrix, list(range(0, len(matrix), 20)), 20) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_leaves(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    matrix = (matrix * rng.lognormal(0, 0.3, (6000, 1))).astype(np.float32)
    vectors_df = frame(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    index = build_index(vectors_df, sample_size=3000)
    probes = index.rows.filter("id % 20 = 0").toArrow()
    assert index.rows.count() == 6000
    assert (
        calibrate(index, probes, 10, 0.5)
        < calibrate(index, probes, 10, 0.95)
        < index.tree.value.n_leaves / 3
    )
    results = collect_sorted_rows(
        search(
            index,
            vectors_df.filter("vec_id % 10 = 0"),
            k=10,
            n_probes=100,
            shard_rows=800,
        )
    )
    assert compute_recall(results, matrix, list(range(0, 6000, 10)), 10) >= 0.9


def test_ties_in_oversized_leaf_are_broken_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [3.1, 0.7, 1.3] if n % 3 == 0 else rng.uniform(-1, 1, 3).tolist())
        for n in range(900)
    ]
    vectors_df = frame(spark, rows, EMBEDDING_SCHEMA)
    results_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (3, 600)"),
        k=4,
        shard_rows=64,
    )
    assert [vec_id for _, _, vec_id, _ in collect_sorted_rows(results_df)] == [
        0,
        6,
        9,
        12,
        0,
        3,
        6,
        9,
    ]


def test_invalid_short_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = frame(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["id", "vector", "leaf", "score"], lit("x"))
    )
    assert collect_sorted_rows(search(build_index(vectors_df), vectors_df)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -3.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, -3.0),
        (2, 1, 0, -3.0),
        (2, 2, 1, -3.0),
    ]


def test_search_returns_empty_result_without_queries_or_neighbours(spark):
    empty_df = frame(spark, [], EMBEDDING_SCHEMA)
    single_row_df = frame(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    index = build_index(single_row_df)
    for results_df in (
        search(build_index(empty_df), single_row_df),
        search(index, empty_df),
        search(index, single_row_df),
    ):
        assert (
            results_df.columns == ["query_id", "rank", "vec_id", "score"]
            and results_df.collect() == []
        )
