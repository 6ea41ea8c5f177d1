"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.files import FileSystem

Key = TypeVar("Key")
Outcome = TypeVar("Outcome")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the roster, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Builds and streams use more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``conf`` extends or overrides the default configuration."""
    builder = SparkSession.builder.appName("chalkline").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chalkline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd, which suits large tables of IDs and numbers."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def scratch_table(rows: DataFrame, purpose: str, dense: bool = False) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet, giving later steps column pruning and accurate size statistics.

    Use this instead of ``checkpoint`` in loops: a checkpoint inherits its plan's size estimate, which every join
    squares, so computing the estimates dominates within a dozen iterations. The table is deleted on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, compression=get_parquet_codec(spark) if dense else None)
    FileSystem(spark).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def map_in_parallel(
    spark: SparkSession, action: Callable[[Key], Outcome], keys: Iterable[Key]
) -> dict[Key, Outcome]:
    """Run an independent Spark action for each key concurrently, so small jobs don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    keys = list(keys)
    with ThreadPoolExecutor(max_workers=max(len(keys), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run unrelated callables concurrently with ``map_in_parallel`` and return their results in order."""
    return list(map_in_parallel(spark, lambda action: action(), actions).values())
