"""N-best SentencePiece encoding and decoding of full texts.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices. Each batch runs
Viterbi once per distinct word. The N best paths can differ from the best path only in the N - 1 words with the
smallest score gap to their second-best path, so the backward A* search covers only those, regardless of text length.

Unigram models score pieces with their stored log-probabilities. BPE models store only merge ranks, which are converted
to log-probabilities using Zipf's law; the best path is then a valid encoding, but may differ from the greedy one.
"""

import itertools
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
)
from sentencepiece import SentencePieceProcessor

from chalkline.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    spans,
)
from chalkline.llm.piece_lattice import Lattice, PieceTrie
from chalkline.llm.workers import map_texts, prepare_workers

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0
SCORE_UNIT = 2**-20
NORMALISER_PROBE = " A  ﬁ\té "

_CHANGE_TYPE = pa.struct(
    {"at": pa.int32(), "n_replaced": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "changes": pa.list_(_CHANGE_TYPE)})
)
_ENCODING_FIELDS = ("ids", "score", "round_trip", "alternatives")
_ENCODING_SCHEMA = (
    "struct<ids: array<int>, score: double, round_trip: boolean, alternatives: "
    "array<struct<score: double, changes: array<struct<at: int, n_replaced: int, ids: array<int>>>>>>"
)


class Vocabulary:
    """Encoding and decoding tables for a SentencePiece model. The model must have byte fallback enabled."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("Expected a SentencePiece model with byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in all_ids
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        if any(b" " in surface.lstrip(b" ") for surface in surfaces.values()):
            raise ValueError(
                "Expected a SentencePiece model whose pieces don't span words"
            )

        log_probs = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(log_probs, log_probs.round()):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            log_probs = np.log(weights / weights.sum())
        scores = np.full(len(all_ids), log_probs.min() - UNKNOWN_PENALTY)
        scores[normal_ids] = log_probs
        surface_to_id = {surface: piece for piece, surface in surfaces.items()}
        self.trie = PieceTrie(
            surface_to_id, byte_ids, (scores / SCORE_UNIT).round().astype(np.int64)
        )

        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in all_ids], pa.binary()
        )
        self._prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        self._is_lossless = (
            self._normalised_by_model(NORMALISER_PROBE)
            == self._prefix + NORMALISER_PROBE
        )

    def _normalised_by_model(self, text: str) -> str:
        return self._model.normalize(text).replace(SPACE_MARK, " ")

    def normalised(self, text: str) -> str:
        """Normalise ``text`` for segmentation. Lossless models also preserve a literal ``SPACE_MARK``."""
        return (
            (text and self._prefix + text)
            if self._is_lossless
            else self._normalised_by_model(text)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        byte_strings = pc.binary_join(
            list_array(self._surfaces.take(flat_ids), offsets), b""
        ).to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in byte_strings
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of spaces. Return the dictionary-encoded words and per-text word offsets."""
    data, text_offsets = get_string_buffers(pa.array(texts, pa.large_string()))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_offsets] = True
    bounds = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(bounds, text_offsets)


def _find_alternative_segmentations(
    lattice: Lattice,
    words: np.ndarray,
    offsets: np.ndarray,
    best_score: int,
    n_alternatives: int,
) -> list[dict]:
    """Return a text's next-best segmentations as edits to the best one, in which its words start at ``offsets``."""
    if not len(words) or not n_alternatives:
        return []
    gaps = lattice.gaps[words]
    n_selected = min(n_alternatives, len(words))
    candidates = np.flatnonzero(
        gaps <= np.partition(gaps, n_selected - 1)[n_selected - 1]
    )
    selected = np.sort(
        candidates[np.argsort(gaps[candidates], kind="stable")[:n_selected]]
    )
    selected_words, offsets = words[selected].tolist(), offsets[selected].tolist()
    best = [
        lattice.pieces[lattice.offsets[word] : lattice.offsets[word + 1]].tolist()
        for word in selected_words
    ]
    fixed_score = best_score - int(lattice.totals[selected_words].sum())
    alternatives = (
        (score, path)
        for score, path in lattice.best_paths(selected_words)
        if path != best
    )
    return [
        {
            "score": (fixed_score + score) * SCORE_UNIT,
            "changes": [
                (pos, len(old), new)
                for pos, old, new in zip(offsets, best, path, strict=True)
                if new != old
            ],
        }
        for score, path in itertools.islice(alternatives, n_alternatives)
    ]


def encode_texts(
    vocabulary: Vocabulary, texts: list[str], n_best: int
) -> pa.StructArray:
    encoded_words, bounds = _split_words(
        [vocabulary.normalised(text) for text in texts]
    )
    lattice = Lattice(
        vocabulary.trie,
        encoded_words.dictionary if len(encoded_words) else pa.array([" "]),
    )
    words = encoded_words.indices.to_numpy()
    lengths = np.diff(lattice.offsets)[words]
    offsets = lengths_to_offsets(lengths)
    scores = row_sums(lattice.totals[words], bounds)
    alternatives = [
        _find_alternative_segmentations(
            lattice,
            words[start:end],
            offsets[start:end] - offsets[start],
            score,
            n_best - 1,
        )
        for start, end, score in zip(
            bounds.tolist(), bounds[1:].tolist(), scores.tolist()
        )
    ]
    ids = list_array(
        lattice.pieces[concat_ranges(lattice.offsets[words], lengths)], offsets[bounds]
    )
    round_trip = pc.equal(vocabulary.decode(ids), pa.array(texts, pa.string()))
    columns = [
        ids,
        pa.array(scores * SCORE_UNIT),
        round_trip,
        pa.array(alternatives, _ALTERNATIVES_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, _ENCODING_FIELDS)


def encode(
    docs: DataFrame, model_file: str, n_best: int = 4, text: str = "text"
) -> DataFrame:
    """Add the ``ids`` and log-probability ``score`` of each full text's best segmentation to ``docs``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in rank order, each with its ``score`` and the
    ``changes`` to apply to ``ids`` (see ``explode_segmentations``). Ties are broken deterministically.
    ``round_trip`` is true if the ids decode to the original text, and false if the model's normaliser altered it.
    Null or empty texts get no ids, score 0 and no alternatives. All rows and other columns are preserved; existing
    columns with the same names are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encode_texts(_load_vocabulary(model.value), texts.to_pylist(), n_best)

    encoding = map_texts(docs.sparkSession, text, encode_batch, _ENCODING_SCHEMA, 2**18)
    return docs.withColumns({name: encoding[name] for name in _ENCODING_FIELDS})


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output to one row per segmentation, with a 1-based ``rank``, ``score`` and full ``ids``."""

    def apply_change(ids: Column, change: Column) -> Column:
        end = change["at"] + change["n_replaced"]
        return concat(
            F.slice(ids, 1, change["at"]),
            change["ids"],
            F.slice(ids, end + 1, size(ids) - end),
        )

    ranked = encoded.withColumn(
        "rank", explode(sequence(lit(1), size("alternatives") + 1))
    )
    alternative = get("alternatives", col("rank") - 2)
    ids = aggregate(reverse(alternative["changes"]), col("ids"), apply_change)
    columns = {
        "ids": coalesce(ids, "ids"),
        "score": coalesce(alternative["score"], "score"),
    }
    return ranked.withColumns(columns).drop("alternatives")


def decode(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Decode each row's ids into a ``decoded`` text column, overwriting any existing column of that name.

    Null ids decode to null. Control pieces produce no output, out-of-vocabulary ids map to the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        slices = spans(batch.value_lengths().fill_null(0).to_numpy(), 2**20)
        return pa.concat_arrays(
            [_load_vocabulary(model.value).decode(batch[span]) for span in slices]
        )

    return encoded.withColumn("decoded", decode_batch(ids))
