"""Utilities for running NumPy code on Arrow text batches in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from chalkline.llm.arrays import spans
from chalkline.llm.frames import sanitize_text
from chalkline.session import new_scratch_path
from chalkline.sources.files import FileSystem

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

_prepared_sessions = weakref.WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was submitted as an archive and is already available there."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_sessions or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystem(spark)
    path = f"{new_scratch_path(spark, package.name)}.zip"
    with fs.create(path) as stream:
        stream.write(bytearray(buffer.getvalue()))
    fs.remove_at_exit(path)
    spark.sparkContext.addPyFile(path)
    _prepared_sessions.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if the session has no explicit limit.

    Spark's default is 64 MB per batch, and the executor and its Python worker each hold several off-heap copies.
    """
    _distribute_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def batch_slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of at most ``max_bytes`` each. An oversized text gets its own slice."""
    return spans(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, max_bytes)


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, batching full texts up to ``max_bytes`` per call."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in batch_slices_by_size(texts, max_bytes):
                yield func(texts[span])
                pa.default_memory_pool().release_unused()

    return map_batches(sanitize_text(text))
