"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the posting lists of one bounded shard.

Posting lists are run-length encoded. Near-duplicates have consecutive document ids, so the longest lists have few
runs, and both merging and probing process a whole run at a time.
"""

import heapq
import math
from bisect import bisect_right

import numpy as np

from chalkline.llm.arrays import concat_ranges

# Cost of a probe relative to a merge step. Determines how many posting lists are treated as long.
MU = 0.002


class InvertedIndex:
    """An index from each token to the documents containing it. Document ids are 0-based positions in ``token_sets``."""

    def __init__(self, token_sets: list[np.ndarray]):
        self._n_documents = len(token_sets)
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        doc_ids = np.repeat(
            np.arange(len(token_sets)), [len(token_set) for token_set in token_sets]
        )[order]
        is_list_start = np.concatenate([[True], tokens[1:] != tokens[:-1]])
        run_offsets = np.flatnonzero(is_list_start | (np.diff(doc_ids, prepend=0) != 1))
        self._tokens = tokens[is_list_start]
        self._lengths = np.diff(np.flatnonzero(is_list_start), append=len(tokens))
        self._first_run = np.append(
            np.flatnonzero(is_list_start[run_offsets]), len(run_offsets)
        )
        self._starts = doc_ids[run_offsets]
        self._stops = self._starts + np.diff(run_offsets, append=len(tokens))
        self._run_keys = (np.cumsum(is_list_start[run_offsets]) - 1) * len(
            token_sets
        ) + self._starts

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, limit: int
    ) -> np.ndarray:
        """Return the document ids below ``limit`` that appear in at least ``threshold`` of the posting lists.

        The heap holds each list's next document id. If the ``threshold`` smallest ids differ, no id below the largest
        of them can qualify, so those lists skip ahead to it by binary search.
        """
        starts = memoryview(self._starts)
        stops = memoryview(self._stops)
        bounds = zip(
            self._first_run[list_ids].tolist(),
            self._first_run[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(starts[run], -stops[run], run, end) for run, end in bounds]
        matches = []
        heapq.heapify(heap)
        while len(heap) >= threshold:
            popped = [heapq.heappop(heap) for _ in range(threshold)]
            target = popped[-1][0]
            if target >= limit:
                break
            if popped[0][0] == target:
                matches += range(target, min(-popped[-1][1], limit))
                target = -popped[-1][1]
                while heap and heap[0][0] < target:
                    popped.append(heapq.heappop(heap))
            for _, _, run, end in popped:
                run = bisect_right(stops, target, run, end)
                if run < end:
                    heapq.heappush(
                        heap, (max(starts[run], target), -stops[run], run, end)
                    )
        return np.array(matches, np.int64)

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the posting lists containing each candidate, driving the binary search from the smaller side."""
        first_runs = self._first_run[list_ids]
        n_runs = self._first_run[list_ids + 1] - self._first_run[list_ids]
        if len(list_ids) * len(candidates) < n_runs.sum():
            runs = (
                np.searchsorted(
                    self._run_keys,
                    list_ids[:, None] * self._n_documents + candidates,
                    "right",
                )
                - 1
            )
            return (
                (runs >= first_runs[:, None]) & (self._stops[runs] > candidates)
            ).sum(axis=0)
        runs = concat_ranges(first_runs, n_runs)
        start_counts, stop_counts = (
            np.bincount(
                np.searchsorted(candidates, bounds[runs]), minlength=len(candidates) + 1
            )
            for bounds in (self._starts, self._stops)
        )
        return np.cumsum(start_counts - stop_counts)[:-1]

    def search(
        self, query: np.ndarray, threshold: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document ids below ``limit`` with at least ``threshold`` query tokens, and their overlap counts.

        A document in ``threshold`` posting lists is still in at least ``threshold - L`` after excluding the L longest.
        Only the remaining short lists are merged; the resulting candidates are then looked up in all lists.
        """
        positions = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < threshold:
            return list_ids[:0], list_ids[:0]
        by_length = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = min(
            int(threshold / (MU * math.log2(self._lengths[by_length[-1]]) + 1)),
            threshold - 1,
        )
        candidates = self._merge_skip(
            by_length[: len(list_ids) - n_long], threshold - n_long, limit
        )
        counts = self._probe(list_ids, candidates)
        return candidates[counts >= threshold], counts[counts >= threshold]
