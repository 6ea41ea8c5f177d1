"""Word shingling and a prefilter that rules out most documents as near-duplicate candidates.

A shingle unique to one document cannot contribute to any overlap, so a document with too many of them cannot reach
the similarity threshold. Counting unique shingles requires shuffling every shingle in the corpus. To minimise shuffle
size, each batch of documents emits each distinct shingle once, as six bytes, packed by bucket. A shingle that occurs
in every document therefore costs no more than one that occurs once per batch.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    lengths_to_offsets,
    mix64,
)
from chalkline.llm.frames import get_shuffle_partitions
from chalkline.llm.workers import prepare_workers, batch_slices_by_size

BATCH_BYTES = 2**22
BATCH_ROWS = SEVERAL = 2**16 - 1
TEXT_BYTES_PER_BUCKET = 2**23

_MESSAGE_SCHEMA = "place int, batch binary, keys binary, owners binary, roll array<struct<id long, size long, digest binary>>"
_MANIFEST_TYPE = pa.list_(
    pa.struct({"id": pa.int64(), "size": pa.int64(), "digest": pa.binary()})
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: max(len(words) - width + 1, 1)]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return (
        shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        if words
        else shingles
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        shingle_set(text, width) for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def compute_digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def _pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _build_messages(
    place: np.ndarray | list[int], batch: pa.Array, **payload: pa.Array
) -> pa.RecordBatch:
    payload_types = {"keys": pa.binary(), "owners": pa.binary(), "roll": _MANIFEST_TYPE}
    null_columns = {
        name: pa.nulls(len(place), dtype) for name, dtype in payload_types.items()
    }
    return pa.record_batch(
        {"place": np.asarray(place, np.int32), "batch": batch} | null_columns | payload
    )


def _get_source_partitions(batches: pa.Array) -> list[int]:
    """Extract the source partition from each batch id, which is a 4-byte partition id followed by a content hash."""
    return [int.from_bytes(batch_id[:4]) for batch_id in batches.to_pylist()]


def _emit_shingle_messages(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit a document manifest and one message per bucket with its shingles and their owner rows."""
    partition_id = TaskContext.get().partitionId()
    for rows in (
        batch[start : start + BATCH_ROWS]
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    ):
        for span in batch_slices_by_size(rows["text"], BATCH_BYTES):
            sets = shingle_sets(rows["text"][span], width)
            sizes = np.array([len(doc_shingles) for doc_shingles in sets])
            manifest = pa.record_batch(
                {"id": rows["id"][span], "size": sizes, "digest": compute_digests(sets)}
            )
            batch_id = pa.scalar(
                partition_id.to_bytes(4)
                + xxh3_128_digest(get_string_buffers(manifest["digest"])[0])
            )
            manifest = pa.ListArray.from_arrays(
                [0, len(sets)], manifest.to_struct_array()
            )
            yield _build_messages(
                [n_buckets + partition_id], pa.repeat(batch_id, 1), roll=manifest
            )

            encoded = pa.array(np.concatenate(sets)).dictionary_encode()
            shingles = mix64(encoded.dictionary.to_numpy())
            indices = encoded.indices.to_numpy()
            owners = np.empty(len(shingles), np.uint16)
            owners[indices] = np.repeat(np.arange(len(sets)), sizes)
            owners[np.bincount(indices) > 1] = SEVERAL
            buckets = ((shingles >> 32) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order, (bucket_ids, counts) = np.argsort(buckets, kind="stable"), np.unique(
                buckets, return_counts=True
            )
            keys = _pack_binary(shingles[order].astype(np.uint32), counts)
            owners = _pack_binary(owners[order], counts)
            yield _build_messages(
                bucket_ids,
                pa.repeat(batch_id, len(bucket_ids)),
                keys=keys,
                owners=owners,
            )


def _find_unique_shingle_owners(bucket: pa.Table) -> pa.Table:
    """Return each batch's owner rows for globally unique shingles. Manifests are re-keyed by source partition."""
    (bucket,) = bucket.combine_chunks().to_batches()
    if bucket["roll"].null_count == 0:
        return pa.table(
            _build_messages(
                _get_source_partitions(bucket["batch"]),
                bucket["batch"],
                roll=bucket["roll"],
            )
        )
    (keys, _), (owners, bounds) = get_string_buffers(
        bucket["keys"]
    ), get_string_buffers(bucket["owners"])
    indices = pa.array(keys.view(np.uint32)).dictionary_encode().indices.to_numpy()
    owners = owners.view(np.uint16)
    is_unique = (np.bincount(indices)[indices] == 1) & (owners != SEVERAL)
    packed_owners = _pack_binary(
        owners[is_unique],
        np.diff(lengths_to_offsets(is_unique)[bounds // owners.itemsize]),
    )
    return pa.table(
        _build_messages(
            _get_source_partitions(bucket["batch"]),
            bucket["batch"],
            owners=packed_owners,
        )
    )


def _count_unique_shingles(messages: pa.Table) -> pa.Table:
    owners, _ = get_string_buffers(messages["owners"].drop_null().combine_chunks())
    n_unique = np.bincount(owners.view(np.uint16), minlength=BATCH_ROWS)
    manifests = [
        pa.Table.from_struct_array(manifest.values)
        for manifest in messages["roll"].drop_null()
    ]
    profiles = [
        manifest.append_column("n_sole", pa.array(n_unique[: len(manifest)]))
        for manifest in manifests
    ]
    return pa.concat_tables(profiles) if profiles else pa.table({})


def profile_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute the shingle set's ``size``, ``digest`` and ``n_sole`` for each (``id``, ``text``) row.

    ``n_sole`` is the number of shingles unique to the row. Truncated-hash collisions can only cause an undercount.
    """
    prepare_workers(texts.sparkSession)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts)
    n_buckets = n_partitions * (1 + n_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET))
    messages = texts.mapInArrow(
        partial(_emit_shingle_messages, width=width, n_buckets=n_buckets),
        _MESSAGE_SCHEMA,
    )
    owner_messages = (
        messages.repartitionById(n_partitions, "place")
        .groupBy("place")
        .applyInArrow(_find_unique_shingle_owners, _MESSAGE_SCHEMA)
    )
    return owner_messages.groupBy("place", "batch").applyInArrow(
        _count_unique_shingles, "id long, size long, digest binary, n_sole long"
    )
