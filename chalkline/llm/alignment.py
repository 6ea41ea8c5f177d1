"""Bounded Levenshtein distances using the diagonal transition algorithm (Ukkonen, 1985).

A single pair has too few diagonals to amortise numpy call overhead, so pairs with similar limits are batched.
"""

import sys
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chalkline.llm.arrays import code_points, lengths_to_offsets, spans
from chalkline.llm.gram_bands import grams

STRIDE, SINGLE_STEPS = 64, 3
DIAGONALS_PER_BATCH = 2**16
COUNTED_WIDTH, COUNTED_FROM_EDITS = 6, 500


def _concat_with_sentinels(
    texts: Sequence[str], text_ids: np.ndarray, sentinel_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the selected texts with non-character sentinels; return code points and start and end offsets."""
    unique_ids, inverse = np.unique(text_ids, return_inverse=True)
    selected = [texts[text_id] for text_id in unique_ids.tolist()]
    symbols = code_points("\0".join(selected) + "\0" * STRIDE).copy()
    offsets = lengths_to_offsets([len(text) + 1 for text in selected])
    symbols[offsets[1:] - 1] = sys.maxunicode + sentinel_offset
    return symbols, offsets[inverse], offsets[inverse + 1] - 1


def _slide(
    ours: np.ndarray, theirs: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> None:
    """Advance each of ``rows`` in place past the longest common prefix of ``ours[row:]`` and ``theirs[column:]``."""
    (active,) = (
        ours.take(rows, mode="clip") == theirs.take(columns, mode="clip")
    ).nonzero()
    row_pos, col_pos = rows[active], columns[active]
    for _ in range(SINGLE_STEPS):
        row_pos, col_pos = row_pos + 1, col_pos + 1
        rows[active] = row_pos
        (matching,) = (ours[row_pos] == theirs[col_pos]).nonzero()
        active = active[matching]
        row_pos = row_pos[matching]
        col_pos = col_pos[matching]
    if len(active):
        ours = sliding_window_view(ours, STRIDE)
        theirs = sliding_window_view(theirs, STRIDE)
    while len(active):
        mismatches = ours[row_pos] != theirs[col_pos]
        mismatches[:, -1] = True
        steps = mismatches.argmax(axis=1)
        rows[active], matching = row_pos + steps, steps == STRIDE - 1
        active = active[matching]
        row_pos = row_pos[matching] + (STRIDE - 1)
        col_pos = col_pos[matching] + (STRIDE - 1)


def _align_pairs(
    texts: Sequence[str],
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    (left, left_starts, left_ends), (right, right_starts, right_ends) = (
        _concat_with_sentinels(texts, left_ids, 1),
        _concat_with_sentinels(texts, right_ids, 2),
    )
    main_diag = limits.max() + 1
    distances = np.full(len(left_ids), -1)
    shifts = right_starts - left_starts
    pairs = np.stack(
        [
            np.arange(len(left_ids)),
            limits,
            left_ends,
            shifts,
            right_ends - shifts - left_ends,
        ]
    )
    wavefront = np.tile(left_starts - 1, (2 * main_diag + 1, 1))
    n_edits = 0
    while pairs.size:
        pair_ids, limits, left_ends, shifts, target_diags = pairs
        low = max(-n_edits, (target_diags - limits).min() + n_edits)
        high = min(n_edits, (target_diags + limits).max() - n_edits)
        diagonals = np.arange(low, high + 1)[:, None]
        window = wavefront[main_diag + low - 1 : main_diag + high + 2]
        rows = np.maximum(
            np.maximum(window[1:-1], window[2:]) + 1, window[:-2], order="C"
        )
        np.minimum(
            rows, np.minimum(left_ends, left_ends + target_diags - diagonals), out=rows
        )
        _slide(left, right, rows.ravel(), (rows + shifts + diagonals).ravel())
        window[1:-1] = rows
        is_aligned = (
            wavefront[main_diag + target_diags, np.arange(len(pair_ids))] == left_ends
        )
        distances[pair_ids[is_aligned]] = n_edits
        if not (is_active := ~is_aligned & (limits > n_edits)).all():
            pairs = pairs.compress(is_active, axis=1)
            wavefront = wavefront.compress(is_active, axis=1)
        n_edits += 1
    return distances


def _passes_qgram_filter(one: str, other: str, limit: int) -> bool:
    """Check that the texts share enough q-grams to be within ``limit`` edits; an edit affects at most q of them."""
    left_grams = grams(one, COUNTED_WIDTH)
    right_grams = grams(other, COUNTED_WIDTH)
    return (
        max(len(left_grams), len(right_grams))
        - len(np.intersect1d(left_grams, right_grams, assume_unique=True))
        <= COUNTED_WIDTH * limit
    )


def compute_edit_distances(
    texts: Sequence[str],
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the Levenshtein distance for each pair of indices into ``texts``, or -1 if it exceeds the pair's limit."""
    lengths = np.array([len(text) for text in texts])
    distances = np.full(len(left_ids), -1)
    left_ids, right_ids = np.where(
        lengths[left_ids] <= lengths[right_ids],
        [left_ids, right_ids],
        [right_ids, left_ids],
    )
    is_candidate = lengths[right_ids] - lengths[left_ids] <= limits
    for i in np.flatnonzero(is_candidate & (limits >= COUNTED_FROM_EDITS)):
        is_candidate[i] = _passes_qgram_filter(
            texts[left_ids[i]], texts[right_ids[i]], limits[i]
        )
    order = np.flatnonzero(is_candidate)[
        np.argsort(limits[is_candidate], kind="stable")
    ]
    for batch in spans(
        1 + limits[order] + lengths[right_ids[order]] // STRIDE, DIAGONALS_PER_BATCH
    ):
        pair_ids = order[batch]
        distances[pair_ids] = _align_pairs(
            texts, left_ids[pair_ids], right_ids[pair_ids], limits[pair_ids]
        )
    return distances
