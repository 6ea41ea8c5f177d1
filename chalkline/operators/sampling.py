"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from chalkline.operators.combine import skew_join
from chalkline.operators.ranks import distribution
from chalkline.session import checkpoint


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    key: str,
    one_in_n: int,
    seed: int,
    bucket_bits: int = 16,
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each stratum's rows, rounded up, adding ``stratum_size`` and ``sample_size``.

    The rows with the lowest hash of the seed and their unique ``key`` are selected, so the sample doesn't
    depend on partitioning or row order. To avoid sorting a stratum in one task, hashes are bucketed by their
    leading bits and counted. A row's rank is then the row count of the lower buckets plus its rank within its
    own, and buckets that start beyond the sample size are pruned before sorting. Hashes above twice the
    sampling rate share the last bucket, which is only ever needed for very small strata.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), key), 1)
    bucket_id = least(
        shiftright(key_hash, 63 - bucket_bits), lit(2 * 2**bucket_bits // one_in_n + 1)
    )
    bucketed = checkpoint(rows.withColumn("_bucket", bucket_id))
    bucket_cols = [*strata, "_bucket"]
    selected_buckets = (
        distribution(bucketed, strata, "_bucket")
        .selectExpr(
            *bucket_cols,
            "n_below",
            "n_total AS stratum_size",
            f"(n_total + {one_in_n - 1}) DIV {one_in_n} AS sample_size",
        )
        .filter("n_below < sample_size")
    )
    rank = col("n_below") + row_number().over(
        Window.partitionBy(bucket_cols).orderBy(key_hash, key)
    )
    return (
        skew_join(bucketed, selected_buckets, bucket_cols, nulls_match=True)
        .withColumn("_place", rank)
        .filter("_place <= sample_size")
        .select(
            *strata,
            "stratum_size",
            "sample_size",
            *(name for name in rows.columns if name not in strata),
        )
    )
