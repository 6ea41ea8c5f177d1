"""Toxicity scoring using a bidirectional GRU with attention pooling over character and word inputs.

Each word is represented by a learned word embedding, the mean of its learned character-trigram embeddings, and its
evidence features (see ``word_features``). Texts are split into overlapping windows and take the maximum window score,
so toxic content is not diluted in long texts. Training uses the same max pooling.

The model is trained in NumPy on a bounded sample and then broadcast. Scoring is a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, split, xxhash64

from chalkline.llm import gru
from chalkline.llm.arrays import HashTable, lengths_to_offsets, concat_ranges
from chalkline.llm.frames import bounded_sample, sanitize_text
from chalkline.llm.word_features import WordEvidence, WordBatch, compute_word_evidence
from chalkline.llm.workers import map_texts

WINDOW, STRIDE = 48, 36
WINDOWS_PER_BATCH = 512
VECTOR_SIZE, UNITS = 8, 16
TRIGRAM_BITS = 13
N_FEATURES = 2 * VECTOR_SIZE + 3
MIN_TEXTS_PER_WORD = 10
CLEAN_PER_STEP, TOXIC_PER_STEP = 24, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity classifier.

    ``weights`` includes the ``words`` and ``trigrams`` embedding tables. All rare words share row 0 of ``words``.
    """

    vocabulary: HashTable
    evidence: WordEvidence
    weights: gru.Weights


def _hash_trigrams(words: WordBatch) -> np.ndarray:
    return (next(words.grams([3])) >> np.uint64(64 - TRIGRAM_BITS)).view(np.int64)


def _build_features(
    weights: gru.Weights,
    word_rows: np.ndarray,
    trigram_rows: np.ndarray,
    sizes: np.ndarray,
    evidence: np.ndarray,
) -> np.ndarray:
    """Build the input feature matrix, with one row per word and a final row of zeros for padding."""
    features = np.zeros((len(sizes) + 1, N_FEATURES), np.float32)
    starts = lengths_to_offsets(sizes)[:-1]
    features[:-1, :VECTOR_SIZE] = weights["words"][word_rows]
    for feature_index, column in enumerate(weights["trigrams"].T, VECTOR_SIZE):
        features[:-1, feature_index] = (
            np.add.reduceat(column.take(trigram_rows), starts) / sizes
        )
    features[:-1, -3:-1] = evidence
    features[:-1, -1] = 1
    return features


def build_windows(
    words: WordBatch, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build sliding windows over the given texts, each of which must contain at least one word.

    Return a (time step, window) matrix of word ids padded with -1, and per-text window offsets.
    """
    starts = words.offsets[text_indices]
    ends = words.offsets[text_indices + 1]
    counts = 1 + -(-np.maximum(ends - starts - WINDOW, 0) // STRIDE)
    starts = np.repeat(starts, counts)
    ends = np.repeat(ends, counts)
    window_starts = np.maximum(
        np.minimum(
            starts + STRIDE * concat_ranges(np.zeros_like(counts), counts),
            ends - WINDOW,
        ),
        starts,
    )
    positions = window_starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < ends, words.ids.take(positions, mode="clip"), -1
    ), lengths_to_offsets(counts)


def _compute_logits(
    weights: gru.Weights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = (
        windows[:, start : start + WINDOWS_PER_BATCH]
        for start in range(0, windows.shape[1], WINDOWS_PER_BATCH)
    )
    return np.concatenate(
        [gru.forward(weights, features.take(batch, axis=0))[0] for batch in batches]
    )


def score_texts(model: ToxicityModel | None, texts: pa.Array) -> np.ndarray:
    words = WordBatch(texts)
    scores = np.zeros(len(texts))
    non_empty = np.flatnonzero(np.diff(words.offsets))
    if model is not None and len(non_empty):
        word_rows = model.vocabulary.get(words.keys())
        features = _build_features(
            model.weights,
            word_rows,
            _hash_trigrams(words),
            words.sizes,
            model.evidence.of(words),
        )
        windows, offsets = build_windows(words, non_empty)
        max_logits = np.maximum.reduceat(
            _compute_logits(model.weights, features, windows), offsets[:-1]
        )
        scores[non_empty] = gru.sigmoid(max_logits.astype(np.float64))
    return scores


def _count_document_frequencies(words: WordBatch, labels: np.ndarray) -> np.ndarray:
    """Count the texts containing each distinct word, by label."""
    counts = np.zeros((2, len(words)), np.int64)
    for label, start, end in zip(labels, words.offsets, words.offsets[1:]):
        counts[label, words.ids[start:end]] += 1
    return counts


def fit(
    texts: pa.Array, labels: np.ndarray, steps: int = 300, seed: int = 0
) -> ToxicityModel | None:
    """Train on in-memory texts. Return None unless each class has at least one text containing words."""
    words = WordBatch(texts)
    rng = np.random.default_rng(seed)
    clean, toxic = (
        np.flatnonzero((labels == label) & (np.diff(words.offsets) > 0))
        for label in (0, 1)
    )
    if not len(clean) or not len(toxic):
        return None
    pa.default_memory_pool().release_unused()
    doc_freqs = _count_document_frequencies(words, labels)
    *leave_one_out, evidence = compute_word_evidence(words, doc_freqs)
    evidence_by_label = np.stack(
        [label_evidence.of(words) for label_evidence in leave_one_out]
    )
    vocab_keys = words.keys()[doc_freqs.sum(axis=0) >= MIN_TEXTS_PER_WORD]
    vocabulary = HashTable(
        vocab_keys, np.arange(1, len(vocab_keys) + 1, dtype=np.int32)
    )
    word_rows = vocabulary.get(words.keys())
    trigram_rows = _hash_trigrams(words)

    weights = gru.init_weights(N_FEATURES, UNITS, rng)
    learning_rates = dict.fromkeys(weights, 0.02)
    for name, n_rows in {
        "words": len(vocab_keys) + 1,
        "trigrams": 2**TRIGRAM_BITS,
    }.items():
        weights[name], learning_rates[name] = (
            rng.normal(0, 0.01, (n_rows, VECTOR_SIZE)).astype(np.float32),
            0.001,
        )
    optimiser = gru.Adam(weights, learning_rates)
    targets = np.repeat([0, 1], [CLEAN_PER_STEP, TOXIC_PER_STEP])

    def compute_gradients(batch: np.ndarray) -> gru.Weights:
        windows, offsets = build_windows(words, batch)
        is_word = windows >= 0
        word_label_keys = (2 * windows + np.repeat(targets, np.diff(offsets)))[is_word]
        unique_keys, windows[is_word] = np.unique(word_label_keys, return_inverse=True)
        ids = unique_keys // 2
        sizes = words.sizes[unique_keys // 2]
        trigrams = trigram_rows[concat_ranges(words.starts[ids], sizes)]
        features = _build_features(
            weights,
            word_rows[ids],
            trigrams,
            sizes,
            evidence_by_label[unique_keys % 2, ids],
        )
        logits = _compute_logits(weights, features, windows)
        top_windows = windows[
            :,
            [
                start + logits[start:end].argmax()
                for start, end in zip(offsets, offsets[1:])
            ],
        ]

        inputs = features[top_windows]
        inputs[..., :-3] += (
            rng.normal(0, 0.1, inputs[..., :-3].shape) * inputs[..., -1:]
        )
        logits, backward = gru.forward(weights, inputs, learning=True)
        grads, d_inputs = backward(
            ((gru.sigmoid(logits) - targets) / len(batch)).astype(np.float32)
        )
        active_ids = ids[top_windows[top_windows >= 0]]
        d_active = d_inputs[top_windows >= 0]
        grads |= {name: np.zeros_like(weights[name]) for name in ("words", "trigrams")}
        np.add.at(grads["words"], word_rows[active_ids], d_active[:, :VECTOR_SIZE])
        sizes = words.sizes[active_ids]
        d_trigrams = np.repeat(
            d_active[:, VECTOR_SIZE:-3] / sizes[:, None].astype(np.float32),
            sizes,
            axis=0,
        )
        np.add.at(
            grads["trigrams"],
            trigram_rows[concat_ranges(words.starts[active_ids], sizes)],
            d_trigrams,
        )
        return grads

    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(clean, CLEAN_PER_STEP), rng.choice(toxic, TOXIC_PER_STEP)]
        )
        optimiser.step(compute_gradients(batch), 1 - step / steps)
    return ToxicityModel(vocabulary, evidence, weights)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 16 * 2**20,
    text: str = "text",
) -> ToxicityModel | None:
    """Train on the documents that have a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

    The hash-based sample is capped at ``max_texts`` full texts and ``max_bytes``, with half of each limit per class.
    Texts are deduplicated by their minimum word-trigram hash; otherwise every word in a heavily duplicated text would
    appear predictive. Null labels are ignored and conflicting labels resolve to 1. Return None if a class is missing.
    """
    doc_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        bounded_sample(
            doc_labels.filter(doc_labels.toxic == label), max_texts // 2, "doc_id"
        )
        for label in (0, 1)
    )
    sample = docs.select("doc_id", col(text).alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    sample = sample.select("toxic", sanitize_text("text").alias("text")).withColumn(
        "words", split("text", " ")
    )
    min_hash = expr(
        "array_min(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))))"
    )
    sample = sample.filter(octet_length("text") <= max_bytes // 2)
    sample = sample.groupBy("toxic", min_hash).agg(F.min("text").alias("text"))
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    rows = (
        sample.withColumn("so_far", running_bytes)
        .filter(col("so_far") <= max_bytes // 2)
        .select("text", "toxic")
    )
    rows = rows.toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum toxicity from 0 to 1 across all windows of the text.

    Null texts and texts with no words score 0, as do all texts if ``model`` is None. Duplicate rows get the same
    score, other columns are preserved, and an existing ``score`` is overwritten.
    """
    return docs.withColumn("score", _score_column(docs, model, text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, leaving the columns unchanged."""
    return docs.filter(_score_column(docs, model, text) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel | None, text: str) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.sparkSession,
        text,
        lambda texts: pa.array(score_texts(model_bc.value, texts)),
        "double",
        2**21,
    )
