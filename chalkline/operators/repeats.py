"""Isolate the few rows that may have duplicate keys, so that the rest can skip the deduplication shuffle.

Only key hashes are shuffled. Duplicate hashes are recorded in a fixed-size bitmap, which is broadcast to every task.
False positives become more likely as the bitmap fills up, but there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from chalkline.session import scratch_table

BITMAP_WORDS = 2**19


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), bit_mask


def build_duplicate_bitmap(keys_df: DataFrame) -> DataFrame:
    """Build a bitmap of the rows that occur more than once in ``keys_df``. Nulls compare as equal."""
    duplicates = (
        keys_df.groupBy(xxhash64(*keys_df.columns).alias("code"))
        .count()
        .filter("count > 1")
    )
    word_index, bit_mask = _word_and_bit(col("code"))
    return scratch_table(
        duplicates.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_marks")
        ),
        "marks",
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], bitmap: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and rows that may be duplicates.

    ``df`` is re-evaluated for each output, and to build the bitmap. If ``bitmap`` is supplied, it must come from
    ``build_duplicate_bitmap`` over these keys together with any others they will be compared against.
    """
    bitmap = build_duplicate_bitmap(df.select(*keys)) if bitmap is None else bitmap
    word_index, bit_mask = _word_and_bit(xxhash64(*keys))
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_unique = zeroifnull("_marks").bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).select(df.columns), joined.filter(
        ~is_unique
    ).select(df.columns)
