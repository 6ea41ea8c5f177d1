"""Subword segmentation lattices, with Viterbi decoding and n-best search.

Scores are integers, so that ties are exact and no result depends on the order of summation.
"""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chalkline.llm.arrays import (
    HashTable,
    get_string_buffers,
    lengths_to_offsets,
    row_sums,
)

NO_PATH = 2**60


class PieceTrie:
    """A byte trie of vocabulary pieces. ``byte_ids`` provides byte fallback for out-of-vocabulary characters."""

    def __init__(
        self, pieces: dict[bytes, int], byte_ids: list[int], scores: np.ndarray
    ):
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = scores
        arcs, terminals = {}, {}
        for piece_bytes, piece_id in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            terminals[state] = piece_id
        self._arcs = HashTable(
            np.array(list(arcs), np.uint64), np.array(list(arcs.values()), np.uint32)
        )
        self._piece_at = np.full(len(arcs) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all pieces in ``data`` that are at most ``max_lengths[start]`` bytes."""
        is_lead = data & 0xC0 != 0x80
        widths = 1 + (data >= 0xC0).astype(np.int8) + (data >= 0xE0) + (data >= 0xF0)
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.uint64)
        is_piece = np.zeros(len(data), bool)
        for length in itertools.count(1):
            states = self._arcs.get(
                states.astype(np.uint64) << 8 | data[starts + (length - 1)]
            )
            pieces = self._piece_at[states]
            match_starts = starts[pieces >= 0]
            is_piece[match_starts[widths[match_starts] == length]] = True
            yield match_starts, match_starts + length, pieces[pieces >= 0]
            active_idx = np.flatnonzero((states != 0) & (max_lengths[starts] > length))
            starts = starts[active_idx]
            states = states[active_idx]
            if not len(starts):
                break
        fallback_idx = np.flatnonzero(np.repeat(~is_piece[is_lead], widths[is_lead]))
        yield fallback_idx, fallback_idx + 1, self.byte_ids[data[fallback_idx]]


class Lattice:
    """Segmentation lattices for a batch of words, with their forward Viterbi scores.

    Nodes are byte boundaries and edges are pieces. For each word, this exposes the best path (``pieces``, indexed by
    ``offsets``), its score (``totals``), and its margin over the second-best path (``gaps``).
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, bounds = get_string_buffers(words)
        word_ids = np.arange(len(words))
        byte_to_word = np.repeat(word_ids, np.diff(bounds))
        self._first = bounds[:-1] + word_ids
        self._last = bounds[1:] + word_ids
        matches = trie.matches(data, bounds[1:][byte_to_word] - np.arange(len(data)))
        starts, ends, pieces = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(ends, kind="stable")
        starts = starts[order]
        ends = ends[order]
        self._piece = pieces[order]
        edge_to_word = byte_to_word[starts]
        self._source, target, self._score = (
            starts + edge_to_word,
            ends + edge_to_word,
            trie.scores[self._piece],
        )
        n_nodes = len(data) + len(words)
        self._edges_into = lengths_to_offsets(np.bincount(target, minlength=n_nodes))

        self._forward = np.full(n_nodes, -NO_PATH)
        self._forward[self._first] = 0
        depth = ends - bounds[edge_to_word]
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        for edges in np.split(by_depth, np.cumsum(np.bincount(depth))[:-1]):
            np.maximum.at(
                self._forward,
                target[edges],
                self._forward[self._source[edges]] + self._score[edges],
            )

        slack = self._forward[target] - self._forward[self._source] - self._score
        best_edge = np.zeros(n_nodes, np.int64)
        second_best_gap = np.full(n_nodes, NO_PATH)
        tight_edges = np.flatnonzero(slack == 0)
        np.maximum.at(best_edge, target[tight_edges], tight_edges)
        slack[best_edge[target[tight_edges]]] = NO_PATH
        np.minimum.at(second_best_gap, target, slack)

        on_path = np.zeros(n_nodes, bool)
        nodes = self._last
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source[best_edge[nodes]]
            nodes = nodes[self._edges_into[nodes] < self._edges_into[nodes + 1]]
        self.pieces = self._piece[best_edge[on_path]]
        self.offsets = lengths_to_offsets(
            row_sums(on_path, np.append(self._first, n_nodes))
        )
        self.totals = self._forward[self._last]
        self.gaps = np.minimum.reduceat(
            np.where(on_path, second_best_gap, NO_PATH), self._first
        )

    def _incoming(self, node: int) -> Iterator[tuple[int, int, int, int]]:
        edges = slice(*self._edges_into[node : node + 2].tolist())
        sources = self._source[edges]
        columns = (
            sources,
            self._forward[sources],
            self._piece[edges],
            self._score[edges],
        )
        return zip(*(column.tolist() for column in columns), strict=True)

    def best_paths(self, words: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every segmentation of a word sequence, best first, as its score and each word's pieces.

        Runs A* backward from the last node. The forward Viterbi scores are an exact heuristic, so every hypothesis
        popped from the queue belongs to the next-best path and no expansion is wasted.
        """
        first_nodes = self._first[words].tolist()
        last_nodes = self._last[words].tolist()
        prefix_scores = [0, *itertools.accumulate(self.totals[words].tolist())]
        tiebreaker = itertools.count(0, -1)
        queue = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(words) - 1,
                last_nodes[-1],
                0,
                None,
            )
        ]
        while queue:
            _, _, word_idx, node, suffix_score, suffix = heapq.heappop(queue)
            if node == first_nodes[word_idx]:
                if word_idx == 0:
                    path = [[] for _ in words]
                    while suffix:
                        word_idx, piece, suffix = suffix
                        path[word_idx].append(piece)
                    yield suffix_score, path
                    continue
                word_idx, node = word_idx - 1, last_nodes[word_idx - 1]
            for source, forward_score, piece, score in self._incoming(node):
                estimate = (
                    prefix_scores[word_idx] + forward_score + score + suffix_score
                )
                heapq.heappush(
                    queue,
                    (
                        -estimate,
                        next(tiebreaker),
                        word_idx,
                        source,
                        score + suffix_score,
                        (word_idx, piece, suffix),
                    ),
                )
