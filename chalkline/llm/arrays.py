"""Numpy helpers for ragged arrays, stored as one flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, returning 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets for an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


class HashTable:
    """A static hash table from distinct 64-bit keys to positive integers, using linear probing over two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._last = 2**bits - 1
        self.keys = np.zeros(2**bits, np.uint64)
        self.values = np.zeros(2**bits, values.dtype)
        slots = self._home(keys)
        while len(keys):
            is_empty = self.values[slots] == 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self.keys[slots] == keys)
            self.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = self._home(keys)
        values = self.values[slots]
        collisions = np.flatnonzero((values != 0) & (self.keys[slots] != keys))
        slots = slots[collisions]
        while len(collisions):
            slots = (slots + 1) & self._last
            values[collisions] = self.values[slots]
            unresolved = (values[collisions] != 0) & (
                self.keys[slots] != keys[collisions]
            )
            collisions = collisions[unresolved]
            slots = slots[unresolved]
        return values
