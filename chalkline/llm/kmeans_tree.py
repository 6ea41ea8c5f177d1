"""Hierarchical k-means tree for maximum inner product search with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10
OPTIMISM = 1.0


@dataclass(frozen=True)
class _Branch:
    """An internal node. Each child is either another branch or a leaf id.

    ``spreads`` is the standard deviation of each child's vectors along a typical direction.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list["_Branch | int"]


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm and return at most ``k`` centroids, dropping empty clusters."""
    centroids = rng.choice(vectors, k, replace=False)
    for _ in range(LLOYD_STEPS):
        labels = _find_nearest_centroids(vectors, centroids)
        membership = (labels == np.unique(labels)[:, None]).astype(vectors.dtype)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids[np.unique(_find_nearest_centroids(vectors, centroids))]


class KMeansTree:
    """Recursively clusters a sample into leaves of at most ``leaf_size`` distinct vectors.

    Nearby leaves get nearby ids.
    """

    def __init__(
        self,
        sample: np.ndarray,
        branching: int = 32,
        leaf_size: int = 48,
        seed: int = 0,
    ):
        self.n_leaves = 0
        rng = np.random.default_rng(seed)

        def build_subtree(vectors: np.ndarray) -> _Branch | int:
            centroids = _fit_kmeans(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            if len(centroids) == 1:
                self.n_leaves += 1
                return self.n_leaves - 1
            labels = _find_nearest_centroids(vectors, centroids)
            clusters = [vectors[labels == child] for child in range(len(centroids))]
            spreads = np.sqrt([cluster.var(axis=0).mean() for cluster in clusters])
            return _Branch(
                centroids, spreads, [build_subtree(cluster) for cluster in clusters]
            )

        self._root = build_subtree(np.unique(sample, axis=0))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            else:
                labels = _find_nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[child], rows[labels == child])
                    for child in np.unique(labels)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        A single priority queue ranks unvisited nodes by an optimistic estimate of their inner product with the query.
        """
        spread_weight = OPTIMISM * np.linalg.norm(query)
        queue, n_pushed = [(0.0, 0, self._root)], 1
        while queue:
            node = heapq.heappop(queue)[2]
            if isinstance(node, int):
                yield node
                continue
            scores = (node.centres @ query + spread_weight * node.spreads).tolist()
            for score, child in zip(scores, node.children, strict=True):
                heapq.heappush(queue, (-score, n_pushed, child))
                n_pushed += 1
