"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each task, then aggregates the counts by language and bucket.
The model is a single broadcast matrix of log-probabilities, sized by the number of buckets and languages.
Scoring multiplies a batch's sparse n-gram counts by this matrix, by gathering its entries and summing them per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from chalkline.llm.arrays import code_points, list_array, lengths_to_offsets, spans
from chalkline.llm.frames import sanitize_text
from chalkline.llm.workers import map_texts, prepare_workers, batch_slices_by_size

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")

MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
N_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256
BLOCK_CHARS = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters.

    ``log_probabilities`` has one row per language and one column per bucket, plus a final column of zeros for padding.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def iter_ngram_blocks(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of the lowercased texts as sparse rows, in blocks of bounded size.

    Texts are split into chunks. A block contains each chunk's text index, its start offset and, per n-gram order, the
    bucket of the n-gram ending at each position. Context-only positions use the padding bucket ``N_BUCKETS``.
    """
    context_len = MAX_NGRAM_ORDER - 1
    rows = []
    chunks = []
    for row, text in enumerate(texts):
        padded = f"{' ' * context_len}{text.lower()} " if text else ""
        for start in range(0, len(padded) - context_len, BLOCK_CHARS):
            rows.append(row)
            chunks.append(padded[start : start + context_len + BLOCK_CHARS])
    rows = np.array(rows)
    sizes = np.array([len(chunk) for chunk in chunks])
    for block in spans(sizes, BLOCK_CHARS):
        characters = code_points("".join(chunks[block]))
        starts = lengths_to_offsets(sizes[block])[:-1]
        hashes = np.ones(len(characters), np.uint32)
        buckets = np.empty((MAX_NGRAM_ORDER, len(characters)), np.int64)
        for lag in range(MAX_NGRAM_ORDER):
            hashes[lag:] ^= characters[: len(characters) - lag]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            buckets[lag] = hashes >> (32 - BUCKET_BITS)
        buckets[:, starts[:, None] + np.arange(context_len)] = N_BUCKETS
        yield rows[block], starts, buckets


def _build_counts_row(
    language: str, n_texts: int, counts: np.ndarray
) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts[:N_BUCKETS])
    offsets = np.array([0, len(buckets)])
    sparse = {
        "buckets": list_array(buckets.astype(np.int32), offsets),
        "counts": list_array(counts[buckets], offsets),
    }
    return pa.record_batch({"language": [language], "n_texts": [n_texts], **sparse})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_texts, counts = {}, {}
    for languages, texts in batches:
        for language in languages.unique().to_pylist():
            language_texts = texts.filter(pc.equal(languages, language))
            if language not in counts:
                n_texts[language], counts[language] = 0, np.zeros(
                    N_BUCKETS + 1, np.int64
                )
                _validate_language_count(len(counts))
            n_texts[language] += len(language_texts)
            for batch_slice in batch_slices_by_size(language_texts, 2**22):
                for _, _, buckets in iter_ngram_blocks(
                    language_texts[batch_slice].to_pylist()
                ):
                    counts[language] += np.bincount(
                        buckets.ravel(), minlength=N_BUCKETS + 1
                    )
    for language in counts:
        yield _build_counts_row(language, n_texts[language], counts[language])


def _merge_counts(
    key: tuple[pa.Scalar, ...], tallies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_texts, counts = 0, np.zeros(N_BUCKETS, np.int64)
    for batch in tallies:
        n_texts += pc.sum(batch["n_texts"]).as_py()
        np.add.at(
            counts,
            batch["buckets"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    yield _build_counts_row(key[0].as_py(), n_texts, counts)


def _validate_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} languages")


def train_language_model(
    docs: DataFrame, smoothing: float = 1e-3, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Train a model on all rows with a non-null language. Duplicate rows are counted each time they occur.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the buckets, so that an
    unseen n-gram gets the same penalty regardless of how much training data a language has.
    """
    prepare_workers(docs.sparkSession)
    schema = "language string, n_texts long, buckets array<int>, counts array<long>"
    labelled = docs.select(
        col(language).alias("language"), sanitize_text(text).alias("text")
    ).dropna()
    per_task = labelled.mapInArrow(_count_ngrams, schema).withColumn(
        "group", floor(spark_partition_id() / 1024)
    )
    per_group = per_task.groupBy("language", "group").applyInArrow(
        _merge_counts, schema
    )
    totals = per_group.groupBy("language").applyInArrow(_merge_counts, schema)
    totals = totals.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
    _validate_language_count(len(totals))

    log_probabilities = np.zeros((len(totals), N_BUCKETS + 1), np.float32)
    for row, buckets, counts in zip(
        log_probabilities, totals["buckets"], totals["counts"], strict=True
    ):
        probabilities = np.full(N_BUCKETS, smoothing / N_BUCKETS)
        counts = counts.values.to_numpy()
        probabilities[buckets.values.to_numpy()] += (
            (1 - smoothing) * counts / max(counts.sum(), 1)
        )
        row[:N_BUCKETS] = np.log(probabilities)
    n_texts = totals["n_texts"].to_numpy()
    return LanguageModel(
        totals["language"].to_pylist(),
        np.log(n_texts / max(n_texts.sum(), 1)),
        log_probabilities,
    )


def _compute_posteriors(texts: list[str], model: LanguageModel) -> np.ndarray:
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    for rows, starts, buckets in iter_ngram_blocks(texts):
        for total, log_probabilities in zip(
            log_likelihoods, model.log_probabilities, strict=True
        ):
            per_position = (
                log_probabilities.take(buckets).sum(axis=0).astype(np.float64)
            )
            np.add.at(total, rows, np.add.reduceat(per_position, starts))
    log_joint = log_likelihoods.T + model.log_priors
    odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text (``lang_pred``) and its posterior probability (``score``).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Existing ``lang_pred`` and ``score`` columns are replaced; rows and
    other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        languages = broadcast_model.value.languages
        predictions = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        scorable_rows = [row for row, value in enumerate(texts) if LETTER.search(value)]
        if scorable_rows and languages:
            posteriors = _compute_posteriors(
                [texts[row] for row in scorable_rows], broadcast_model.value
            )
            predictions[scorable_rows], scores[scorable_rows] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        labels = pa.array([*languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    prediction = map_texts(
        docs.sparkSession,
        text,
        predict,
        "struct<language: string, score: double>",
        2**22,
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
