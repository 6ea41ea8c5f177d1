"""Split CSV files into records in parallel, with support for multiline quoted values.

A line break ends a record if and only if it follows an even number of quotes in its file. Files are read as
splittable text, and a first pass counts the quotes per block to determine whether each block starts inside
a quoted value. Line breaks within quotes are preserved, regardless of the record terminator (LF or CRLF).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    endswith,
    equal_null,
    floor,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from chalkline.operators.combine import skew_join
from chalkline.session import checkpoint

_BLOCK_KEY = ("file", "block")
_FIELD_PATTERN = r"""(?:(?:"[^"]*+")++|[^,"\n]*+)"""
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def _strip_carriage_return(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))


def _with_running_count(lines: DataFrame) -> DataFrame:
    """Add ``within``, the number of preceding lines in the same block that have an odd quote count.

    ``lines`` must be in scan order. A window function would shuffle every line just to restore that order.
    """

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, n_odd = None, 0
        for batch in filter(len, batches):
            files, blocks, is_odd = (
                batch[name].to_numpy() for name in (*_BLOCK_KEY, "is_odd")
            )
            is_block_start = np.append(
                (files[0], blocks[0]) != current_block,
                (np.diff(files) != 0) | (np.diff(blocks) != 0),
            )
            prefix_sum = n_odd + is_odd.cumsum(dtype=np.int64) - is_odd
            block_prefix_sum = prefix_sum - np.maximum.accumulate(
                prefix_sum * is_block_start
            )
            current_block = (files[-1], blocks[-1])
            n_odd = block_prefix_sum[-1] + is_odd[-1]
            yield batch.append_column("within", pa.array(block_prefix_sum))

    return lines.mapInArrow(add_running_count, f"{lines.schema.toDDL()}, within bigint")


def _merge_multiline_records(lines: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Return one row per CSV ``record``, merging lines that are spanned by a quoted value."""
    n_odd_before_block = F.sum("n_odd").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("n_odd")
    annotated = skew_join(
        lines,
        broadcast(block_stats.select(*_BLOCK_KEY, n_odd_before_block.alias("earlier"))),
        _BLOCK_KEY,
    )
    annotated = _with_running_count(annotated).withColumn(
        "n_before", col("earlier") + col("within")
    )
    is_single_line = (col("n_before") % 2 == 0) & (col("is_odd") == 0)
    sorted_lines = sort_array(collect_list(struct("block", "no", "line")))
    multiline_records = annotated.filter(~is_single_line).groupBy(
        "file", floor(col("n_before") / 2)
    )
    multiline_records = multiline_records.agg(
        array_join(sorted_lines["line"], "\n").alias("record")
    )
    error_message = concat(
        lit("A quote is out of place in the CSV record "), left("record", lit(200))
    )
    validated = when(
        col("record").rlike(_VALID_RECORD_PATTERN), col("record")
    ).otherwise(raise_error(error_message))
    return multiline_records.select(validated.alias("record")).union(
        annotated.filter(is_single_line).select("line")
    )


def read_records(
    spark: SparkSession, path: str, line_breaks_in_values: bool = True
) -> tuple[str, DataFrame]:
    """Return the header and each non-empty data ``record`` as text. All files under ``path`` must share the header."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS no",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS is_odd""",
    )
    first_row = lines.filter("block = 0").select(_strip_carriage_return("line")).first()
    header = first_row[0] if first_row else ""
    is_header = col("line").isin(header, f"{header}\r")
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.sum("is_odd").alias("n_odd"),
        count_if(is_header).alias("n_headers"),
        equal_null(F.min("no"), F.min(when(is_header, col("no")))).alias("is_headed"),
    )
    block_stats = checkpoint(block_stats)
    n_odd, n_headers, n_files, n_header_mismatches = block_stats.selectExpr(
        "sum(n_odd)",
        "zeroifnull(sum(n_headers))",
        "count_if(block = 0)",
        "count_if(block = 0 AND NOT is_headed)",
    ).first()
    if n_header_mismatches:
        raise ValueError(
            f"{n_header_mismatches} of the files in {path} don't start with the header {header}"
        )

    records = (
        _merge_multiline_records(lines, block_stats)
        if n_odd and line_breaks_in_values
        else lines.selectExpr("line AS record")
    )
    records = records.select(_strip_carriage_return("record").alias("record"))
    data_records = records.filter(~col("record").isin("", header))
    if n_headers > n_files:
        n_rows_matching_header = (
            records.filter(col("record") == header).count() - n_files
        )
        data_records = data_records.union(
            spark.range(n_rows_matching_header).select(lit(header))
        )
    return header, data_records
