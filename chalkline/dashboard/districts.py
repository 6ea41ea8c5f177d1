"""Per-district dashboard documents, written on the executors. Each holds only that district's metrics and students.

District names may contain any character, so each directory is named by the SHA-256 hash of the district name.
``index`` maps names to hashes.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, sha2

from chalkline.dashboard.document import (
    LIST_SECTIONS,
    OBJECT_SECTIONS,
    get_section_sort_orders,
    build_sections,
)
from chalkline.operators.combine import create_literal_df, skew_join
from chalkline.sources.files import FileSystem
from chalkline.sources.json_document import RECORD_TYPE, read_documents, write_documents
from chalkline.warehouse.models import Warehouse


def _with_district_key(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["district_name"]).withColumn(
        "district", sha2("district_name", 256)
    )


def publish_documents(warehouse: Warehouse, base_dir: str) -> None:
    """Write one document per district name in ``dim_school``, replacing all of ``base_dir`` once the write completes."""
    sections = {
        name: _with_district_key(df)
        for name, df in build_sections(warehouse, ["district_name"]).items()
    }
    object_sections = {
        name: sections[name].drop("district_name") for name in OBJECT_SECTIONS
    }
    list_sections = {
        name: (sections[name], sort_order)
        for name, sort_order in get_section_sort_orders().items()
    }
    with FileSystem(warehouse.spark).replacement(base_dir) as staging_dir:
        write_documents(staging_dir, "district", object_sections, list_sections)
        _with_district_key(
            warehouse["dim_school"].select("district_name").distinct()
        ).write.json(f"{staging_dir}/index")


def find_document_path(
    spark: SparkSession, base_dir: str, district_name: str
) -> str | None:
    """Return the path of a district's document, or ``None`` if it doesn't exist."""
    return FileSystem(spark).last_match(
        f"{base_dir}/district={hashlib.sha256(district_name.encode()).hexdigest()}/part-*"
    )


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all published documents as rows of ``district_name``, ``section``, ``item_no`` and ``fields``."""
    index = spark.read.schema("district_name string, district string").json(
        f"{base_dir}/index"
    )
    if index.isEmpty():
        return create_literal_df(
            spark,
            [],
            f"district_name string, section string, item_no bigint, fields {RECORD_TYPE}",
        )
    records = read_documents(
        spark, f"{base_dir}/district=*", OBJECT_SECTIONS, LIST_SECTIONS
    )
    records = records.withColumn(
        "district", regexp_extract("file", r"([0-9a-f]{64})/[^/]+$", 1)
    )
    return skew_join(records, index, ["district"]).select(
        "district_name", "section", "item_no", "fields"
    )
