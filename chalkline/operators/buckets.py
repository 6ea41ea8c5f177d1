"""Scratch tables bucketed by a join key, so that repeated joins on that key avoid a shuffle."""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from chalkline.operators.combine import skew_join, union_all
from chalkline.session import get_parquet_codec, new_scratch_path
from chalkline.sources.files import FileSystem

ROWS_PER_BUCKET = 2_000_000
SAMPLED_SHARE, MIN_SAMPLED_CROWD = 0.001, 5


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: ``n`` hash buckets on the ``key`` column."""

    key: str
    n: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.n, self.key)

    def keep(self, partitioned_df: DataFrame, purpose: str) -> DataFrame:
        """Write a bucketed ``scratch_table`` and read it back. The catalog entry is only needed to open it."""
        spark = partitioned_df.sparkSession
        name = f"scratch_{uuid.uuid4().hex}"
        path = new_scratch_path(spark, purpose)
        partitioned_df.write.bucketBy(self.n, self.key).saveAsTable(
            name, "parquet", path=path, compression=get_parquet_codec(spark)
        )
        FileSystem(spark).remove_at_exit(path)
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        nulls_match: bool = False,
    ) -> DataFrame:
        """Run the bucketed equivalent of ``skew_join``. ``on`` must include the bucket key, whose nulls never match.

        The other columns use non-equi-join predicates; otherwise Spark would shuffle on all of them.
        """
        renamed = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in on}
        conditions = [col(self.key) == col(renamed[self.key])] + [
            coalesce(
                col(name) == col(alias), lit(nulls_match) & isnull(name) & isnull(alias)
            )
            for name, alias in renamed.items()
            if name != self.key
        ]
        return rows.join(other.withColumnsRenamed(renamed), conditions, how).drop(
            *renamed.values()
        )


def plan_buckets(key: str, *tables: DataFrame) -> Buckets | None:
    """Choose a bucket count that bounds the bucket size, based on a sample of the tables' keys.

    A bucket can't be split, so this returns ``None`` if a single hot key would fill two buckets.
    """
    key_counts = (
        union_all(df.select(key) for df in tables)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .count()
    )
    total, max_count = key_counts.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    n = max(
        math.ceil(total / SAMPLED_SHARE / ROWS_PER_BUCKET),
        key_counts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        None
        if max_count > max(2 * total / max(n, 8), MIN_SAMPLED_CROWD)
        else Buckets(key, n)
    )


def get_join_function(buckets: Buckets | None) -> Callable[..., DataFrame]:
    """Return the bucketed join if ``buckets`` is given, otherwise ``skew_join``."""
    return buckets.join if buckets else skew_join
