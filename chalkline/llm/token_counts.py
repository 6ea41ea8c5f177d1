"""Exact token counts for a byte-level BPE tokenizer, using a two-tier lookup in each task.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. The first tier is a
broadcast hash table of the corpus's frequent pre-tokens. Misses are encoded through the second tier, a cache in each
Python worker that persists across tasks. Both tiers are optimisations only and never affect the counts.

Counting requires no shuffle. To build the table, each task emits one fixed-size heavy-hitter sketch.
"""

import itertools
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh3_64_intdigest

from chalkline.llm.arrays import HashTable, lengths_to_offsets, row_sums, spans
from chalkline.llm.frames import sanitize_text
from chalkline.llm.workers import map_texts, prepare_workers, batch_slices_by_size

# The byte-level BPE pre-tokenization pattern, and the mapping from unprintable bytes to vocabulary characters.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

SAFE_BOUNDARY = re.compile(r"(?<=[!-~])[ \n]")
NON_LATIN = re.compile(r"[^\x00-\u024f]")

CHUNK_CHARS = 2**18
CACHE_ENTRIES = 2**18
MAX_CACHED_LENGTH = 48
FAN_IN = 8


class _Encoder:
    """Per-worker tokenizer with an LRU cache of token counts by pre-token."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(
                "Expected a byte-level BPE tokenizer without a normalizer or a prefix space"
            )
        self._special = re.compile(
            "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
        )
        self._tokenize = self._tokenizer.model.tokenize
        self._cached = lru_cache(CACHE_ENTRIES)(self._encode)
        self._splits_alike = lru_cache(CACHE_ENTRIES)(self._compare_splits)

    def _encode(self, pre_token: str) -> int:
        return len(
            self._tokenize(
                pre_token.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
        )

    def _compare_splits(self, character: str) -> bool:
        probe = f"a{character}1{character}!{character}"
        expected_lengths = [
            end - start
            for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        ]
        return expected_lengths == [
            len(pre_token) for pre_token in PRE_TOKEN.findall(probe)
        ]

    def lengths(self, pre_tokens: Iterable[str]) -> list[int]:
        cached, encode = self._cached, self._encode
        return [
            (
                cached(pre_token)
                if len(pre_token) <= MAX_CACHED_LENGTH
                else encode(pre_token)
            )
            for pre_token in pre_tokens
        ]

    def can_split(self, text: str) -> bool:
        """Return whether ``PRE_TOKEN`` splits ``text`` the same way as the tokenizer.

        The two differ on special tokens and on characters that only one of them classifies as a letter.
        """
        if self._special.search(text):
            return False
        return text.isascii() or all(
            map(self._splits_alike, set(NON_LATIN.findall(text)))
        )

    def count_directly(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _hash_pre_tokens(pre_tokens: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, pre_tokens)), np.uint64, len(pre_tokens)
    )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split ``text`` at pre-token boundaries into chunks of about ``CHUNK_CHARS`` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _count_batch_tokens(
    texts: list[str], table: HashTable, encoder: _Encoder
) -> np.ndarray:
    counts, rows, chunks = np.zeros(len(texts), np.int64), [], []
    for row, text in enumerate(texts):
        if encoder.can_split(text):
            chunks += _split_into_chunks(text)
            rows += [row] * (len(chunks) - len(rows))
        else:
            counts[row] = encoder.count_directly(text)
    for span in spans(np.array([len(chunk) for chunk in chunks]), CHUNK_CHARS):
        chunk_matches = [
            PRE_TOKEN.findall(chunk, concurrent=False) for chunk in chunks[span]
        ]
        pre_tokens = list(itertools.chain.from_iterable(chunk_matches))
        lengths = table.get(_hash_pre_tokens(pre_tokens)).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = encoder.lengths(map(pre_tokens.__getitem__, misses.tolist()))
        np.add.at(
            counts,
            rows[span],
            row_sums(
                lengths, lengths_to_offsets([len(matches) for matches in chunk_matches])
            ),
        )
    return counts


def _sketch_heavy_hitters(
    partial_counts: Iterable[pa.StructArray], size: int
) -> pa.Array:
    """Merge a stream of value counts into a single-row sketch of the ``size`` most frequent values."""
    sketch = pa.table(
        {"values": pa.array([], pa.string()), "counts": pa.array([], pa.int64())}
    )
    for counts in partial_counts:
        combined = pa.concat_tables(
            [sketch, pa.Table.from_struct_array(counts).cast(sketch.schema)]
        )
        totals = combined.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        sketch = totals.rename_columns({"counts_sum": "counts"}).sort_by(
            [("counts", "descending")]
        )[:size]
    return pa.ListArray.from_arrays(
        [0, len(sketch)], sketch.to_struct_array().combine_chunks()
    )


def _find_frequent_words(docs: DataFrame, text: str, size: int) -> list[str]:
    """Return the heavy hitters among the corpus's space-separated words, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for (texts,) in batches:
            for span in batch_slices_by_size(texts, 2**22):
                counts = pc.split_pattern(texts[span], " ").flatten().value_counts()
                yield counts.filter(
                    pc.less_equal(
                        pc.binary_length(counts.field("values")), MAX_CACHED_LENGTH
                    )
                )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sketch": _sketch_heavy_hitters(count_words(batches), size)}
        )

    def merge_sketches(key: tuple[pa.Scalar, ...], children: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sketch": _sketch_heavy_hitters(
                    (child.values for child in children["sketch"]), size
                ),
                "node": [key[0]],
            }
        )

    schema = "sketch array<struct<values string, counts long>>"
    texts = docs.select(sanitize_text(text).alias("text"))
    sketches = texts.mapInArrow(sketch_partition, schema).withColumn(
        "node", spark_partition_id()
    )
    n_nodes = texts.rdd.getNumPartitions()
    while n_nodes > 1:
        parents = sketches.withColumn("node", floor(col("node") / FAN_IN)).groupBy(
            "node"
        )
        sketches, n_nodes = parents.applyInArrow(
            merge_sketches, f"{schema}, node long"
        ), -(-n_nodes // FAN_IN)
    return [
        word for root in sketches.select("sketch.values").collect() for word in root[0]
    ]


def build_token_count_table(
    docs: DataFrame, tokenizer_file: str, size: int = 60_000, text: str = "text"
) -> HashTable:
    """Build a token count lookup for up to ``size`` frequent pre-tokens in ``docs``, using under 72 bytes per entry."""
    prepare_workers(docs.sparkSession)
    candidates = (
        pre_token
        for word in _find_frequent_words(docs, text, size)
        for pre_token in PRE_TOKEN.findall(f" {word}")
    )
    pre_tokens = list(dict.fromkeys(candidates))[:size]
    lengths = _load_encoder(Path(tokenizer_file).read_text("utf-8")).lengths(pre_tokens)
    return HashTable(_hash_pre_tokens(pre_tokens), np.array(lengths, np.uint8))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table: HashTable | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without truncation, padding or inserted special tokens.

    Null or empty texts have 0 tokens. A special token that appears literally in a text counts as one. Duplicate rows
    get the same count, other columns are preserved, and an existing ``n_tokens`` is overwritten. To skip the pass that
    builds the lookup table, supply a ``table`` from ``build_token_count_table`` built with the same tokenizer.
    """
    spark = docs.sparkSession
    table = table or build_token_count_table(docs, tokenizer_file, text=text)
    broadcast_state = spark.sparkContext.broadcast(
        (table, Path(tokenizer_file).read_text("utf-8"))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        lookup_table, definition = broadcast_state.value
        return pa.array(
            _count_batch_tokens(
                texts.to_pylist(), lookup_table, _load_encoder(definition)
            )
        )

    return docs.withColumn(
        "n_tokens", map_texts(spark, text, count_batch, "long", 2**22)
    )
