"""Lossless CSV I/O: round trips preserve nulls versus empty strings, whitespace, quotes and line breaks."""

import csv
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    nanvl,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from chalkline.session import map_in_parallel, scratch_table
from chalkline.sources.csv_records import read_records
from chalkline.sources.files import FileSystem
from chalkline.sources.schemas import EXTRACTS, OPTIONAL_COLUMNS, SCHEMAS

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark substitutes the nullValue marker for empty fields and then compares every value with that marker.
# With the default marker (the empty string), a quoted "" would also be read as null.
_NULL_MARKER = "\x00null\x00"


def write_csv(
    rows: DataFrame,
    output_dir: str,
    publish_dir: str | None = None,
    **file_options: str,
) -> None:
    """Write ``rows`` in parallel with a header in each file, replacing any previous export once complete.

    The previous export is moved out of ``publish_dir``, the directory delivered to consumers (default ``output_dir``).
    ``file_options`` are file-level Spark writer options, such as ``compression``.
    """
    options = _CSV_OPTIONS | {
        "header": "true",
        "emptyValue": '""',
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    with FileSystem(rows.sparkSession).replacement(
        output_dir, publish_dir
    ) as staging_dir:
        rows.write.options(**options, **file_options).csv(staging_dir)


def export_tables(
    tables: Mapping[str, DataFrame], output_dir: str, **file_options: str
) -> None:
    """Write each table as CSV to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    map_in_parallel(
        spark,
        lambda name: write_csv(
            tables[name], f"{output_dir}/{name}", output_dir, **file_options
        ),
        tables,
    )


def _cast_field(raw_value: Column, field: StructField, path: str) -> Column:
    if isinstance(field.dataType, StringType):
        return raw_value
    cast_attempts = [raw_value.try_cast(field.dataType)]
    if isinstance(field.dataType, IntegralType):
        # DataFrame libraries write 3 as 3.0 when an integer column contains nulls.
        cast_attempts.append(
            regexp_replace(raw_value, r"\.0+$", "").try_cast(field.dataType)
        )
    error_prefix = f"{path}: column {field.name} must be of type {field.dataType.simpleString()} but holds "
    value = coalesce(*cast_attempts, raise_error(concat(lit(error_prefix), raw_value)))
    if isinstance(field.dataType, DoubleType):
        # Convert NaN to null: Spark orders NaN above every number, so it would exceed every threshold.
        value = nanvl(value, lit(None))
    return when(raw_value != "", value)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read a CSV file or directory into ``schema``, matching columns by header name.

    Missing ``optional`` columns are read as null. Missing required columns or inconsistent headers across files
    raise ``ValueError`` immediately. A value that can't be cast to its type fails the job that reads it.

    Large files are split across tasks. Disable ``line_breaks_in_values`` to treat each line as a record, for files
    that have stray quotes in unquoted values.
    """
    header, records = read_records(spark, path, line_breaks_in_values)
    header_cols = next(csv.reader([header]))
    missing_cols = [name for name in schema.names if name not in header_cols]
    if missing_required := [name for name in missing_cols if name not in optional]:
        raise ValueError(
            f"{path} lacks the columns {missing_required}; its header has {header_cols}"
        )
    if duplicate_cols := [name for name in schema.names if header_cols.count(name) > 1]:
        raise ValueError(f"{path} has the columns {duplicate_cols} more than once")
    raw_schema = ", ".join(f"_{i} string" for i in range(len(header_cols)))
    parsed = from_csv(
        "record",
        raw_schema,
        _CSV_OPTIONS | {"nullValue": _NULL_MARKER, "mode": "FAILFAST"},
    )
    raw_cols = {
        name: col(f"_{i}") for i, name in enumerate(header_cols)
    } | dict.fromkeys(missing_cols, lit(None).cast("string"))
    typed_cols = (
        _cast_field(raw_cols[field.name], field, path).alias(field.name)
        for field in schema
    )
    return records.select(inline(array(parsed))).select(*typed_cols)


def read_extracts(
    spark: SparkSession,
    input_dir: str,
    optional: Collection[str] = (),
    line_breaks_in_values: bool = True,
) -> dict[str, DataFrame]:
    """Read the five source extracts, each from the file or directory ``<input_dir>/<name>.csv``."""

    def read_extract(name: str) -> DataFrame:
        return read_csv(
            spark,
            f"{input_dir}/{name}.csv",
            SCHEMAS[name],
            optional,
            line_breaks_in_values,
        )

    return map_in_parallel(spark, read_extract, EXTRACTS)


def load_extracts(
    spark: SparkSession, input_dir: str, line_breaks_in_values: bool = True
) -> dict[str, DataFrame]:
    """Parse the five extracts once and materialize them, since a build reads each one several times.

    Every value is type-checked before this returns, so type errors surface before anything is published.
    """
    extracts = read_extracts(spark, input_dir, OPTIONAL_COLUMNS, line_breaks_in_values)
    return map_in_parallel(
        spark, lambda name: scratch_table(extracts[name], name, dense=True), extracts
    )
