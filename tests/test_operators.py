"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from chalkline.operators.combine import collect_at_most, skew_join
from chalkline.operators.components import connected_components
from chalkline.operators.latest import earliest, latest
from chalkline.operators.least_squares import fit_by_group, fitted_value
from chalkline.operators.neighbours import nearest_neighbours
from chalkline.operators.ranks import distribution, median_of, with_rank_counts
from chalkline.operators.sampling import stratified_sample
from tests.support import assert_same_rows, frame, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_standard_join(spark, how, nulls_match):
    left_df = frame(
        spark, [("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)], "key string, own int"
    )
    right_df = frame(
        spark, [("a", 6), ("a", 7), (None, 8), ("c", 9)], "key string, theirs int"
    )
    condition = (
        left_df.key.eqNullSafe(right_df.key)
        if nulls_match
        else left_df.key == right_df.key
    )
    expected_df = left_df.join(right_df, condition, how).drop(right_df.key)
    assert collect_sorted_rows(
        skew_join(left_df, right_df, ["key"], how, nulls_match)
    ) == collect_sorted_rows(expected_df)


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_latest_and_earliest_keep_whole_rows(spark):
    data = [("a", 1, "x"), ("a", 2, None), (None, None, "y"), (None, 1, "z")]
    df = frame(spark, data, "k string, at int, v string")
    assert collect_sorted_rows(latest(df, ["k"], ["at"])) == [
        ("a", 2, None),
        (None, 1, "z"),
    ]
    assert collect_sorted_rows(earliest(df, ["k"], ["at"])) == [
        ("a", 1, "x"),
        (None, None, "y"),
    ]


def test_rank_counts_and_medians_match_brute_force(spark):
    rng = random.Random(1)
    candidate_values = [i / 7 for i in range(-20, 20)]
    data = [
        (rng.choice(["a", "b", None]), rng.choice([None, *candidate_values]))
        for _ in range(301)
    ]
    values = {
        group: [v for g, v in data if g == group and v is not None]
        for group in ("a", "b", None)
    }
    df = frame(spark, data, "g string, v double")

    def compute_rank_counts(group, value):
        peers = values[group] if value is not None else []
        return (
            sum(peer < value for peer in peers),
            peers.count(value),
            len(values[group]),
        )

    rank_counts_df = with_rank_counts(df, ["g"], "v").select(
        "g", "v", "n_below", "n_equal", "n_total"
    )
    assert_same_rows(
        rank_counts_df.collect(), [(*row, *compute_rank_counts(*row)) for row in data]
    )
    for bucket_width in (None, 0.5):
        medians_df = (
            distribution(df, ["g"], "v", bucket_width).groupBy("g").agg(median_of("v"))
        )
        assert_same_rows(
            medians_df.collect(),
            [(group, statistics.median(values[group])) for group in values],
        )


def test_stratified_sample_is_deterministic_and_unbiased(spark):
    df = spark.range(30_000).select(
        "id", when(col("id") < 21, "small").alias("stratum")
    )

    def draw_sample(source_df, seed, **options):
        return collect_sorted_rows(
            stratified_sample(source_df, ["stratum"], "id", 20, seed, **options),
            "stratum",
            "id",
        )

    sample = draw_sample(df, 1)
    assert Counter(stratum for stratum, _ in sample) == {"small": 2, None: 1499}
    assert statistics.mean(row_id for _, row_id in sample) == pytest.approx(
        15_000, rel=0.05
    )
    assert draw_sample(df.repartition(5), 1, bucket_bits=3) == sample
    assert len(set(draw_sample(df, 2)) & set(sample)) < 120


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(100_000), 31_000)
    chain = nodes[:30_000]
    star = nodes[30_000:-10]
    cycle = nodes[-10:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
        (-1, -1),
    ]
    expected = [
        (node, root)
        for root, *members in map(sorted, (chain, star, cycle))
        for node in members
    ]
    assert collect_sorted_rows(
        connected_components(frame(spark, edges, "a int, b int"), "a", "b")
    ) == sorted(expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("n_points", [1, 4, 600])
def test_nearest_neighbours_with_clusters_duplicates_and_outliers(spark, n_points):
    rng = random.Random(1)
    point_factories = [
        lambda: (0.5, 0.5, 0.5),
        lambda: tuple(0.25 + rng.uniform(-1e-4, 1e-4) for _ in range(3)),
        lambda: tuple(rng.random() for _ in range(3)),
    ]
    points = [
        (1.0, 1.0, 0.0),
        *(rng.choice(point_factories)() for _ in range(n_points - 1)),
    ]
    expected = []
    for i, point in enumerate(points):
        neighbours = sorted(
            (math.dist(point, other), j) for j, other in enumerate(points) if j != i
        )
        expected += [
            (i, rank, j, distance)
            for rank, (distance, j) in enumerate(neighbours[:5], start=1)
        ]
    df = frame(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "id int, x double, y double, z double",
    )
    assert_same_rows(
        nearest_neighbours(df, "id", ["x", "y", "z"], 5).collect(), expected
    )


def test_least_squares_with_collinear_and_constant_predictors(spark):
    rng = np.random.default_rng(1)
    full_rank = rng.normal(600, 200, (50, 4)).round(1)
    collinear = full_rank.copy()
    constant = full_rank.copy()
    collinear[:, 1] = 2 * collinear[:, 0] + 1
    constant[:, :2] = [500.1, 0]
    groups = {
        "free": full_rank,
        "collinear": collinear,
        "constant": constant,
        "underdetermined": full_rank[:2],
    }
    data = [
        (name, i, *row)
        for name, matrix in groups.items()
        for i, row in enumerate(matrix.tolist())
    ]
    df = frame(
        spark, data, "name string, no int, a double, b double, c double, y double"
    )
    fitted = df.join(fit_by_group(df, ["name"], "abc", "y"), "name").select(
        "name", "no", fitted_value("abc")
    )
    fitted = collect_sorted_rows(fitted)
    for name, matrix in groups.items():
        design_matrix = np.column_stack([np.ones(len(matrix)), matrix[:, :3]])
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, matrix[:, 3], rcond=1e-12)[0]
        )
        assert [value for group, _, value in fitted if group == name] == pytest.approx(
            expected, rel=1e-8
        )
