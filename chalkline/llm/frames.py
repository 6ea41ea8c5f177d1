"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from chalkline.operators.combine import skew_join
from chalkline.session import scratch_table

BROADCAST_ROWS = 1_000_000
PARTITIONS_PER_NARROW_FILE = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text consistently."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of once per array element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(rows: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``keys``. Return all rows if the input is within the limit."""
    fraction = min(1.0, 2 * limit / max(rows.count(), 1))
    return rows.filter(uniform(*keys) < fraction).orderBy(uniform(*keys)).limit(limit)


def narrow_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write narrow numeric rows to a ``scratch_table``, repartitioned by the first two columns and coalesced.

    Shuffle partitions are sized for text, so one file per partition would produce small files whose creation
    overhead outweighs the cost of writing the data.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_files = math.ceil(
        max(get_shuffle_partitions(rows), 4 * n_cores) / PARTITIONS_PER_NARROW_FILE
    )
    return scratch_table(rows.repartition(*rows.columns[:2]).coalesce(n_files), purpose)


def join_narrow_table(
    wide_df: DataFrame, narrow_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialised table of a few fixed-width columns, avoiding a shuffle where possible.

    ``narrow_df`` is broadcast if it has at most ``BROADCAST_ROWS`` rows. Otherwise both sides are shuffled, and
    skewed keys are split.
    """
    return skew_join(
        wide_df,
        broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df,
        on,
        how,
    )
