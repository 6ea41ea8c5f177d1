"""Duplicate student detection queries, run against a directory of raw Parquet tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from chalkline.identity.rules_based import (
    children,
    build_identifier_links,
    near_duplicates,
)
from chalkline.session import new_scratch_path, scratch_table
from chalkline.sources.store import Store
from chalkline.sources.tables import read_table


def near_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of student ids that are likely duplicates caused by a typo."""
    return near_duplicates(read_table(spark, data_dir, "students"))


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids that are linked by a shared state id or by the same name and birth date."""
    students = read_table(spark, data_dir, "students")
    return children(students, build_identifier_links(students))
