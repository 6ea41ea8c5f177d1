"""Executor-side I/O for JSON documents made up of a few objects and large arrays of flat records.

Documents are never loaded fully into memory.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    inline,
    lag,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    struct,
    to_json,
    when,
)

from chalkline.operators.combine import skew_join, union_all
from chalkline.session import checkpoint
from chalkline.sources.files import FileSystem

RECORD_TYPE = "map<string, variant>"
_DOCUMENT_COLUMN = "document_no"

# Delimiter between records in an array, and its escaped form for occurrences inside string values.
_BETWEEN_RECORDS, _ESCAPED = "},{", r"},\u007b"


def _to_json_record(columns: Sequence[str]) -> Column:
    record = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return replace(record, lit(_BETWEEN_RECORDS), lit(_ESCAPED))


def write_document(
    path: str, objects: Mapping[str, DataFrame], arrays: Mapping[str, DataFrame]
) -> None:
    """Write a compact JSON document containing single-row ``objects`` followed by ``arrays`` of records.

    Arrays preserve DataFrame row order, and missing values are written as null. An executor writes the document
    one record at a time, and any existing file is replaced only after the write completes.
    """
    objects = {
        name: df.withColumn(_DOCUMENT_COLUMN, lit(0)) for name, df in objects.items()
    }
    input_order = [monotonically_increasing_id()]
    ordered_arrays = {
        name: (df.withColumn(_DOCUMENT_COLUMN, lit(0)), input_order)
        for name, df in arrays.items()
    }
    fs = FileSystem(next(iter(objects.values())).sparkSession)
    with fs.workspace_beside(path) as staging_dir:
        write_documents(staging_dir, _DOCUMENT_COLUMN, objects, ordered_arrays)
        (document,) = fs.entries(f"{staging_dir}/{_DOCUMENT_COLUMN}=0")
        fs.rename(document.path, path, replace=True)


def write_documents(
    output_dir: str,
    key: str,
    objects: Mapping[str, DataFrame],
    arrays: Mapping[str, tuple[DataFrame, Sequence[Column]]],
) -> None:
    """Write one JSON document per value of the ``key`` column, as a single file in ``<output_dir>/<key>=<value>``.

    Each object must have one row per document, and each array is paired with its sort order. Executors write one
    record at a time, using the record's closing brace as the text writer's line separator.
    """
    document_keys = next(iter(objects.values())).select(key)
    fragments = []
    delimiter = "{"

    def serialize_member(df: DataFrame, member_no: int, item_no: Column) -> DataFrame:
        unclosed_json = regexp_replace(
            _to_json_record([name for name in df.columns if name != key]), r"\}\z", ""
        )
        return df.select(
            key,
            lit(member_no).alias("member_no"),
            item_no.alias("item_no"),
            unclosed_json.alias("text"),
        )

    prefixes = []
    for name in (*objects, *arrays):
        prefixes.append(
            f"{delimiter}{json.dumps(name)}:{'[' if name in arrays else ''}"
        )
        delimiter = "]," if name in arrays else ","
        if name in arrays:
            df, sort_cols = arrays[name]
            fragments.append(
                serialize_member(
                    df,
                    len(prefixes),
                    row_number().over(Window.partitionBy(key).orderBy(*sort_cols)),
                )
            )
        else:
            fragments.append(serialize_member(objects[name], len(prefixes), lit(1)))
    prefixes.append(delimiter.removesuffix(","))
    fragments.append(
        document_keys.withColumns({"member_no": lit(len(prefixes)), "text": lit("")})
    )

    # Prepend the prefixes of all members since the previous row's member, so empty arrays are still written.
    prev_member_no = lag("member_no", default=0).over(
        Window.partitionBy(key).orderBy("member_no", "item_no")
    )
    row_prefix = array_join(
        F.slice(lit(prefixes), prev_member_no + 1, col("member_no") - prev_member_no),
        "",
    )
    output_df = union_all(fragments).withColumn(
        "text", concat(when(col("item_no") > 1, ",").otherwise(row_prefix), "text")
    )
    writer = (
        output_df.sortWithinPartitions(key, "member_no", "item_no")
        .select(key, "text")
        .write.partitionBy(key)
    )
    writer.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep="}"
    )


def _records_in_file_order(
    spark: SparkSession, path: str, objects: Sequence[str], arrays: Sequence[str]
) -> DataFrame:
    """Return each record with its ``file``, ``block``, ``no`` (increasing within a block) and any section it ``opens``.

    Files are split on the record delimiter, and each fragment is padded into a standalone JSON document for parsing.
    """
    fragment = col("value")
    padded = concat_ws(
        "",
        when(~fragment.startswith("{"), '{"_rest":[{'),
        fragment,
        when(~fragment.endswith("}"), "}]}"),
    )
    member_types = (
        {"_rest": f"array<{RECORD_TYPE}>"}
        | dict.fromkeys(objects, RECORD_TYPE)
        | dict.fromkeys(arrays, f"array<{RECORD_TYPE}>")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in member_types.items()
    )
    parsed = from_json(
        padded, schema, {"mode": "FAILFAST", "allowNonNumericNumbers": "false"}
    )
    records = array(
        [col(name) if name in objects else get(name, 0) for name in member_types]
    )
    return (
        spark.read.text(path, lineSep=_BETWEEN_RECORDS)
        .withColumns(
            {
                "file": col("_metadata.file_path"),
                "block": col("_metadata.file_block_start"),
            }
        )
        .select("file", "block", inline(array(parsed)))
        .select(
            "file",
            "block",
            explode(map_from_arrays(lit(list(member_types)), records)).alias(
                "member", "fields"
            ),
        )
        .filter("fields IS NOT NULL")
        .withColumn("no", monotonically_increasing_id())
        .selectExpr("file", "block", "no", "nullif(member, '_rest') AS opens", "fields")
    )


def read_documents(
    spark: SparkSession, path: str, objects: Sequence[str], arrays: Sequence[str]
) -> DataFrame:
    """Read documents under ``path`` as one row per record: ``file``, ``section``, 1-based ``item_no``, ``fields``."""
    records = checkpoint(_records_in_file_order(spark, path, objects, arrays))
    section_start = struct(array("block", "no").alias("place"), "opens")
    section_starts = (
        records.dropna(subset=["opens"])
        .groupBy("file")
        .agg(collect_list(section_start).alias("openings"))
    )
    section = array_max(
        F.filter("openings", lambda start: start["place"] <= array("block", "no"))
    )["opens"]
    records = skew_join(records, section_starts, ["file"]).withColumn(
        "section", section
    )
    block_keys = ["file", "section", "block"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file", "section").orderBy("block")
    )
    block_offsets = records.groupBy(block_keys).agg(
        (running_count - F.max("no")).alias("shift")
    )
    return skew_join(records, block_offsets, block_keys).selectExpr(
        "file", "section", "no + shift AS item_no", "fields"
    )


def read_document(
    spark: SparkSession, path: str, objects: Sequence[str], arrays: Sequence[str]
) -> DataFrame:
    return read_documents(spark, path, objects, arrays).drop("file")
