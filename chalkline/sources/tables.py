"""Readers for raw Parquet tables (one ``<name>.parquet`` file or folder each) and simple output helpers."""

from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chalkline.operators.combine import union_all
from chalkline.sources.schemas import EXTRACTS, SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


class ParquetSources(Mapping[str, DataFrame]):
    """Lazy mapping of the five warehouse source tables by name. A table's files are listed on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = cache(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACTS)

    def __len__(self) -> int:
        return len(EXTRACTS)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the schema of the raw table ``name``.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
