"""Cluster growth trajectories with k-means on the Fall-to-Winter and Winter-to-Spring score gains."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct

from chalkline.functions.exact import exact_difference
from chalkline.session import checkpoint
from chalkline.warehouse.current import SEASONS, pivot_by_season

Point = tuple[float, float]

_log = logging.getLogger(__name__)

_MAX_ITERATIONS = 300
_GAIN_COLUMNS = ("first_gain", "second_gain")


def gains(results: DataFrame) -> DataFrame:
    """Compute both gains for each student and subject with a score in all three main windows."""
    complete_cases = pivot_by_season(results, list(SEASONS), "scaled_score").dropna(
        subset=list(SEASONS)
    )
    return complete_cases.select(
        "student_id",
        "subject_id",
        exact_difference("winter.scaled_score", "fall.scaled_score").alias(
            "first_gain"
        ),
        exact_difference("spring.scaled_score", "winter.scaled_score").alias(
            "second_gain"
        ),
    )


def _with_nearest_centre(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    candidates = [
        struct(
            (col("first_gain") - first) ** 2 + (col("second_gain") - second) ** 2,
            *map(lit, (cluster_no, first, second)),
        )
        for cluster_no, (first, second) in enumerate(centres, start=1)
    ]
    candidate_type = "struct<squared_distance: double, cluster_no: int, centre_first: double, centre_second: double>"
    nearest = array_min(array(candidates).cast(f"array<{candidate_type}>"))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _refine_centres(
    points: DataFrame, centres: list[Point], k: int, tolerance: float
) -> tuple[float, list[Point]]:
    """Iterate until there are ``k`` clusters and each centre is within ``tolerance`` of its cluster's mean.

    MLlib guarantees neither, though both usually hold already. Returns the sum of squared distances and the centres.
    """
    weight = col("count")
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres)
        clusters = (
            _with_nearest_centre(points, centres)
            .groupBy("cluster_no")
            .agg(
                struct(
                    *(
                        F.sum(weight * col(gain)) / F.sum(weight)
                        for gain in _GAIN_COLUMNS
                    )
                ).alias("mean"),
                F.sum(weight * col("squared_distance")).alias("squares"),
                F.max(struct("squared_distance", *_GAIN_COLUMNS)).alias("farthest"),
            )
            .collect()
        )
        max_shift = max(
            math.dist(cluster.mean, centres[cluster.cluster_no - 1])
            for cluster in clusters
        )
        if len(clusters) == k and max_shift <= tolerance:
            return sum(cluster.squares for cluster in clusters), centres
        centres = [tuple(cluster.mean) for cluster in clusters]
        if len(centres) < k:
            centres.append(max(cluster.farthest for cluster in clusters)[1:])
    raise RuntimeError(f"The clusters haven't settled after {_MAX_ITERATIONS} passes")


def find_centres(
    gains: DataFrame,
    k: int = 4,
    tolerance: float = 0.5,
    max_unexplained_ratio: float = 0.6,
    max_runs: int = 8,
) -> list[Point]:
    """Return ``k`` cluster centres in ascending order, or the distinct points if there are at most ``k``.

    Gains have one decimal place, so k-means runs on weighted distinct points rather than on students. Outliers can
    cause a poor local optimum, so it restarts if the unexplained share of variance exceeds ``max_unexplained_ratio``.
    """
    points = checkpoint(gains.groupBy(*_GAIN_COLUMNS).count())
    total_ss_sql = " + ".join(
        f"sum(count * {g} * {g}) - pow(sum(count * {g}), 2) / sum(count)"
        for g in _GAIN_COLUMNS
    )
    n_points, total_ss = points.selectExpr("count(*)", total_ss_sql).first()
    if n_points <= k:
        return sorted(map(tuple, points.select(*_GAIN_COLUMNS).collect()))
    vectors = points.withColumn("features", array_to_vector(array(*_GAIN_COLUMNS)))
    runs = []
    for seed in range(max_runs):
        model = KMeans(
            k=k, seed=seed, weightCol="count", maxIter=300, tol=tolerance / 2
        ).fit(vectors)
        runs.append(
            _refine_centres(
                points,
                [tuple(centre.tolist()) for centre in model.clusterCenters()],
                k,
                tolerance,
            )
        )
        if min(runs)[0] <= max_unexplained_ratio * total_ss:
            break
    else:
        unexplained_pct = 100 * min(runs)[0] / total_ss
        _log.warning(
            "The gains show no clear patterns: the best clusters leave %.0f%% of their variation",
            unexplained_pct,
        )
    return min(runs)[1]


def assign(gains: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the nearest centre and its 1-based cluster number to each row."""
    return _with_nearest_centre(gains, centres).drop("squared_distance")
