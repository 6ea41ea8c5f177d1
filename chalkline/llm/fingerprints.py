"""Document fingerprints using the randomised edit distance embedding of Chakraborty, Goldenberg and Koucky (2016).

A random walk scans a text and emits the character at its cursor on each step. A coin flip that depends only on the
step and that character decides whether the cursor advances. All texts share the same coin flips, so two walks
misaligned by an edit drift until they resynchronise, then stay aligned. This maps edit distance between texts to
Hamming distance between the emitted sequences.

A fingerprint holds an 8-bit hash for each of ``SAMPLES`` steps in each of ``WALKS`` walks. Steps are sampled across
the whole walk regardless of its length, and texts of similar length mostly sample the same steps.
"""

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    lit,
    sequence,
    size,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from chalkline.functions.exact import as_column
from chalkline.llm.arrays import code_points, lengths_to_offsets, mix64, spans
from chalkline.llm.frames import let
from chalkline.llm.workers import map_texts

WALKS, SAMPLES = 8, 16
FINGERPRINT_BYTES = WALKS * SAMPLES
COIN_PERIOD = 4096
CHARS_PER_BATCH = 2**22
SCALAR_WALK_THRESHOLD = 6


def _deterministic_random_bits(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit words that are reproducible across machines and numpy versions."""
    return mix64(
        mix64(np.arange(np.prod(shape), dtype=np.uint64) + np.uint64(seed << 40))
    ).reshape(shape)


def get_coin_flips() -> np.ndarray:
    """Return whether the cursor advances, indexed by step (modulo ``COIN_PERIOD``) and the character's low byte."""
    return _deterministic_random_bits(1, COIN_PERIOD, 256) >> np.uint64(63) == 1


@cache
def _stays() -> np.ndarray:
    """Build the dwell time table: entry ``256 * step + byte`` counts steps spent on a character reached at ``step``."""
    advances = get_coin_flips()
    dwell_times = np.ones((COIN_PERIOD, 256), np.uint8)
    for step in 2 * list(reversed(range(COIN_PERIOD))):
        dwell_times[step] = np.where(
            advances[step], 1, dwell_times[(step + 1) % COIN_PERIOD] + 1
        )
    return dwell_times.ravel()


@cache
def reservoir_steps() -> np.ndarray:
    """Return the steps at which size-1 reservoir sampling replaces its item, for each walk and sample.

    The last replacement before a walk ends is uniform over that walk, and the same for most walks of similar length.
    """
    draws = (
        (_deterministic_random_bits(2, 64, WALKS, SAMPLES) >> np.uint64(11)) + 1
    ) / 2**53
    steps = np.zeros(draws.shape)
    for i in range(1, len(steps)):
        steps[i] = np.minimum(np.floor((steps[i - 1] + 1) / draws[i]), 2**32 - 1)
    return steps.astype(np.uint32)


def _walk_single_text(symbols: bytes, start_step: int) -> np.ndarray:
    table = memoryview(_stays())
    period_mask = COIN_PERIOD - 1
    steps = accumulate(
        symbols,
        lambda step, symbol: step + table[(step & period_mask) << 8 | symbol],
        initial=start_step,
    )
    return np.diff(np.fromiter(steps, np.int64, len(symbols) + 1))


def _walk_batch(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Compute each walk's dwell time on each character. ``texts`` must be sorted by descending length.

    The walk is vectorised across texts, one character at a time, until so few remain that a scalar loop is faster.
    """
    lengths = np.array([len(text) for text in texts])
    table = _stays()
    symbols = np.concatenate(texts, dtype=np.uint8, casting="unsafe")
    offsets = lengths_to_offsets(lengths)
    dwell_times = np.empty((len(symbols), WALKS), np.uint8)
    rows = dwell_times.view(f"V{WALKS}").ravel()
    cursors = offsets[:-1].copy()
    steps = np.tile(np.arange(WALKS) * (COIN_PERIOD // WALKS), (len(texts), 1))
    for n_active in range(len(texts), SCALAR_WALK_THRESHOLD, -1):
        cursors = cursors[:n_active]
        steps = steps[:n_active]
        for _ in range(cursors[-1], offsets[n_active]):
            dwell = table.take(
                (steps & (COIN_PERIOD - 1)) << 8
                | symbols.take(cursors).repeat(WALKS).reshape(-1, WALKS)
            )
            rows[cursors] = dwell.view(rows.dtype).ravel()
            steps += dwell
            cursors += 1
    for cursor, end, start_steps in zip(
        cursors[:SCALAR_WALK_THRESHOLD], offsets[1:], steps.tolist()
    ):
        dwell_times[cursor:end] = np.transpose(
            [
                _walk_single_text(symbols[cursor:end].tobytes(), step)
                for step in start_steps
            ]
        )
    return np.split(dwell_times, offsets[1:-1])


def _sample_walks(text: np.ndarray, dwell_times: np.ndarray) -> np.ndarray:
    exit_steps = dwell_times.T.cumsum(dtype=np.int64)
    ends = exit_steps[len(text) - 1 :: len(text)]
    starts = np.concatenate([[0], ends[:-1]])[:, None]
    candidates = reservoir_steps()
    steps = (
        candidates * (candidates < (ends[:, None] - starts).astype(np.uint32))
    ).max(axis=0)
    sampled_chars = text[
        np.searchsorted(exit_steps, starts + steps, "right") % len(text)
    ]
    hash_inputs = (
        steps.astype(np.uint64) << 21 | sampled_chars
    ).ravel() << 8 | np.arange(FINGERPRINT_BYTES, dtype=np.uint64)
    return mix64(hash_inputs) >> 56


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    lengths = pc.utf8_length(texts).to_numpy()
    order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    fingerprints = np.zeros((len(texts), FINGERPRINT_BYTES), np.uint8)
    for batch in spans(lengths[order], CHARS_PER_BATCH):
        encoded = [code_points(text) for text in texts.take(order[batch]).to_pylist()]
        fingerprints[order[batch]] = [
            _sample_walks(text, dwell_times)
            for text, dwell_times in zip(encoded, _walk_batch(encoded), strict=True)
        ]
    return pa.array(map(bytes, fingerprints), pa.binary())


def with_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with a ``FINGERPRINT_BYTES``-byte fingerprint of each full text.

    Fingerprints depend only on the text, so identical texts always match. Null or empty text yields all zeros.
    """
    return docs.withColumn(
        output_col,
        map_texts(docs.sparkSession, text, fingerprint_texts, "binary", 2**26),
    )


def _split_into_bands(fingerprint: Column | str, width: int) -> Column:
    """Split into bands of ``width`` samples. Column names are resolved outside the lambda to avoid alias shadowing."""
    positions = sequence(lit(1), lit(FINGERPRINT_BYTES - width + 1), lit(width))
    return let(
        as_column(fingerprint),
        lambda value: transform(positions, lambda pos: substring(value, pos, width)),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples, which estimates 1 minus the normalised Hamming distance."""
    matches = zip_with(
        _split_into_bands(left, 1), _split_into_bands(right, 1), lambda x, y: x == y
    )
    return size(array_remove(matches, False)) / FINGERPRINT_BYTES


def bands(fingerprint: Column | str, width: int) -> Column:
    """Hash each band of ``width`` consecutive samples. Texts with similar walks are likely to share a band hash."""
    return transform(
        _split_into_bands(fingerprint, width),
        lambda samples, index: xxhash64(index, samples),
    )
