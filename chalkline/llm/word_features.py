"""Word-level features for text classification: the word, its character n-grams, and how predictive each is.

Labels apply to whole documents but depend on only a few words, so a network trained from scratch overfits a small
sample before it identifies them. Each word therefore also gets *evidence* features: a lower bound on the increase in
the label's log-odds when the word or one of its n-grams is present.
"""

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    HashTable,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    spans,
)

STRIP_CHARS = string.punctuation + "«»‹›“”„‘’…¡¿–—"
# Shorter n-grams of toxic words match too many benign words that are absent from the training sample.
GRAM_SIZES = range(6, 8)
CONFIDENCE_Z = 2.5
MIN_EVIDENCE = 0.5


class WordBatch:
    """A batch of texts tokenized into lowercase words, with leading and trailing punctuation stripped.

    ``ids`` maps each occurrence to its distinct word, and ``offsets`` marks where each text starts in ``ids``.
    The distinct words are padded with a space on each side and concatenated; ``starts`` holds their character offsets.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(texts)
        raw = tokens.flatten().dictionary_encode()
        normalised = pc.utf8_trim(
            pc.utf8_lower(raw.dictionary), STRIP_CHARS
        ).dictionary_encode()
        lengths = pc.utf8_length(normalised.dictionary).to_numpy()
        ids = normalised.indices.to_numpy()[raw.indices.to_numpy()]
        is_word = lengths[ids] > 0
        self.ids = ids[is_word]
        self.offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.sizes = lengths + 2
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        word_list = pa.ListArray.from_arrays(
            [0, len(lengths)], normalised.dictionary.cast(pa.string())
        )
        self._characters = code_points(
            f" {pc.binary_join(word_list, '  ')[0].as_py()} "
        )[: self.sizes.sum()]

    def __len__(self) -> int:
        return len(self.sizes)

    def keys(self) -> np.ndarray:
        """Return a hash of each distinct word."""
        keys = np.empty(len(self), np.uint64)
        for span in spans(self.sizes, 2**16):
            start = self.starts[span.start]
            sizes = self.sizes[span]
            positions = concat_ranges(np.zeros(len(sizes), np.int64), sizes).view(
                np.uint64
            )
            char_hashes = mix64(
                positions << np.uint64(21)
                | self._characters[start : start + len(positions)]
            )
            keys[span] = np.add.reduceat(char_hashes, self.starts[span] - start)
        return keys

    def grams(self, sizes: Collection[int] = GRAM_SIZES) -> Iterator[np.ndarray]:
        """For each of ``sizes``, yield the n-gram hash at every position, or 0 where it crosses a word boundary."""
        hashes = np.ones(len(self._characters), np.uint64)
        ends = self.starts + self.sizes
        within_word = np.ones(len(hashes), bool)
        for size in range(1, max(sizes) + 1):
            next_chars = self._characters[size - 1 :]
            hashes[: len(next_chars)] += next_chars
            hashes *= GOLDEN_RATIO_64
            if size in sizes:
                yield hashes * within_word
            within_word[np.maximum(ends - size, self.starts)] = False


def _evidence(n_pos: np.ndarray, n_neg: np.ndarray, base_rate: float) -> np.ndarray:
    """Compute the log-odds ratio of the positive rate's Wilson lower bound to the base rate."""
    n = np.maximum(n_pos + n_neg, 1)
    z2 = CONFIDENCE_Z**2
    lower = (n_pos + z2 / 2 - CONFIDENCE_Z * np.sqrt(n_pos * n_neg / n + z2 / 4)) / (
        n + z2
    )
    lower = np.clip(lower, base_rate, 1 - 1e-6)
    log_odds_ratio = np.log(lower / (1 - lower) * (1 - base_rate) / base_rate)
    return np.where(log_odds_ratio >= MIN_EVIDENCE, log_odds_ratio, 0).astype(
        np.float32
    )


class _EvidenceLookup:
    """Sparse lookup table that stores only keys with positive evidence."""

    def __init__(self, keys: np.ndarray, evidence: np.ndarray):
        has_evidence = (evidence > 0) & (keys != 0)
        self._rows = HashTable(
            keys[has_evidence], np.arange(1, has_evidence.sum() + 1, dtype=np.int32)
        )
        self._evidence = np.concatenate([[0], evidence[has_evidence]], dtype=np.float32)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._evidence[self._rows.get(keys)]


@dataclass(frozen=True)
class WordEvidence:
    words: _EvidenceLookup
    grams: list[_EvidenceLookup]

    def of(self, words: WordBatch) -> np.ndarray:
        """Return the word-level evidence and the maximum n-gram evidence for each distinct word."""
        max_evidence = np.zeros(words.sizes.sum(), np.float32)
        for lookup, keys in zip(self.grams, words.grams(), strict=True):
            np.maximum(max_evidence, lookup.of(keys), out=max_evidence)
        return np.stack(
            [
                self.words.of(words.keys()),
                np.maximum.reduceat(max_evidence, words.starts),
            ],
            axis=1,
        )


def compute_word_evidence(
    words: WordBatch, doc_freqs: np.ndarray
) -> tuple[WordEvidence, WordEvidence, WordEvidence]:
    """Compute evidence from each distinct word's document frequencies for labels 0 and 1.

    The first two results are leave-one-out estimates that exclude one text with label 0 and label 1, respectively.
    They prevent target leakage during training. The third uses the full counts and is for inference.
    """
    base_rate = float((doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2))

    def build_lookups(
        keys: np.ndarray, n_neg: np.ndarray, n_pos: np.ndarray
    ) -> list[_EvidenceLookup]:
        above_base_rate = n_pos > base_rate * (n_pos + n_neg)
        keys, n_neg, n_pos = (
            keys[above_base_rate],
            n_neg[above_base_rate],
            n_pos[above_base_rate],
        )
        counts = (
            (n_pos, np.maximum(n_neg - 1, 0)),
            (np.maximum(n_pos - 1, 0), n_neg),
            (n_pos, n_neg),
        )
        return [_EvidenceLookup(keys, _evidence(*pair, base_rate)) for pair in counts]

    def build_ngram_lookups(keys: np.ndarray) -> list[_EvidenceLookup]:
        encoded = pa.array(keys).dictionary_encode()
        counts = (
            np.bincount(encoded.indices.to_numpy(), np.repeat(freqs, words.sizes))
            for freqs in doc_freqs
        )
        return build_lookups(encoded.dictionary.to_numpy(), *counts)

    tables = zip(
        build_lookups(words.keys(), *doc_freqs),
        *map(build_ngram_lookups, words.grams()),
        strict=True,
    )
    return tuple(
        WordEvidence(word_lookup, ngram_lookups)
        for word_lookup, *ngram_lookups in tables
    )
