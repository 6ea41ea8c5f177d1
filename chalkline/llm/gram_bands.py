"""MinHash bands over character n-grams, for finding texts within a relative edit distance.

Fingerprint walks diverge as the number of edits grows, so long near-duplicates rarely share a fingerprint band. An
edit affects at most ``width`` n-grams, so the fraction of shared n-grams depends only on the edit rate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from chalkline.llm.arrays import GOLDEN_RATIO_64, code_points, list_array, mix64
from chalkline.llm.workers import map_texts

BANDS, GRAMS_PER_BAND = 128, 4
MAX_AFFECTED_GRAMS_PERCENT = 40


def choose_gram_width(percent: int) -> int:
    """Return the largest n where editing ``percent`` of a text affects at most ``MAX_AFFECTED_GRAMS_PERCENT`` of n-grams."""
    return max(1, MAX_AFFECTED_GRAMS_PERCENT // max(percent, 1))


def grams(text: str, width: int) -> np.ndarray:
    """Hash each ``width``-character n-gram of the padded text, adding an occurrence index to keep repeats distinct."""
    padding = "\0" * (width - 1)
    symbols = code_points(padding + (text or "\0") + padding).astype(np.uint64)
    hashes = np.full(len(symbols) - width + 1, GOLDEN_RATIO_64)
    for shift in range(width):
        hashes += symbols[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    hashes.sort()
    positions = np.arange(len(hashes), dtype=np.uint64)
    run_starts = np.maximum.accumulate(positions[1:] * (hashes[1:] != hashes[:-1]))
    hashes[1:] += positions[1:] - run_starts
    return hashes


def _compute_bands(text: str, width: int) -> np.ndarray:
    """Compute each band by combining the successors of its hash ring position under several n-gram hash functions."""
    ring_positions = np.arange(BANDS, dtype=np.uint64) * np.uint64(2**64 // BANDS)
    hashes = grams(text, width)
    band_hashes = ring_positions
    for _ in range(GRAMS_PER_BAND):
        hashes = mix64(hashes)
        hashes.sort()
        band_hashes = mix64(band_hashes) ^ hashes.take(
            hashes.searchsorted(ring_positions), mode="wrap"
        )
    return band_hashes.view(np.int64)


def gram_bands(spark: SparkSession, text: Column | str, percent: int) -> Column:
    """Return ``BANDS`` hashes per full text. Texts of any length within ``percent`` edits very likely share one."""

    def compute_batch_bands(texts: pa.Array) -> pa.Array:
        band_hashes = np.array(
            [
                _compute_bands(doc, choose_gram_width(percent))
                for doc in texts.to_pylist()
            ],
            np.int64,
        )
        return list_array(band_hashes.ravel(), np.arange(len(texts) + 1) * BANDS)

    return map_texts(spark, text, compute_batch_bands, "array<bigint>", 2**22)
