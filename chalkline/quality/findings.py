"""Diagnostic queries that list the records and values causing a check to fail.

The first column of each table is used as its record id.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    count,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from chalkline.operators.combine import skew_join, union_all, exclude_keys
from chalkline.quality.checks import Check, Tables


def find_duplicate_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the duplicated values of each named key, ignoring keys with a null component.

    ``n_distinct_rows`` distinguishes exact duplicates, which are safe to drop, from conflicting rows.
    """
    key_structs = [
        struct(
            lit(name).alias("check_name"),
            array([col(c).cast("string") for c in key]).alias("key"),
        )
        for name, key in keys.items()
    ]
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("n_copies"))
        .select(inline(array(key_structs)), "n_copies")
        .filter(forall("key", isnotnull))
        .groupBy("check_name", "key")
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_distinct_rows"))
        .filter("n_rows > 1")
        .select(
            "check_name",
            array_join("key", "|").alias("key_value"),
            "n_rows",
            "n_distinct_rows",
        )
    )


def _place(check: Check) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
    ]


def _find_violations(
    tables: Tables, checks: Sequence[Check], detail_fn: Callable[[Check], list[Column]]
) -> DataFrame:
    """Return the violating rows. Each check reads only two columns and pushes its filter down to the scan."""

    def find_violating_rows(check: Check) -> DataFrame:
        df = tables[check.table]
        record_id = col(df.columns[0]).alias("record_id")
        return df.filter(check.offends()).select(
            *_place(check), record_id, *detail_fn(check)
        )

    return union_all(map(find_violating_rows, checks))


def find_missing_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per record and violated ``not_null`` check."""
    return _find_violations(tables, checks, lambda check: [])


def find_out_of_range(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per ``accepted_range`` violation, with the value and whether it is below or above the range."""

    def build_detail_columns(check: Check) -> list[Column]:
        value = col(check.column)
        side = when(value < check.allowed[0], "below").otherwise("above")
        return [value.cast("double").alias("bad_value"), side.alias("side")]

    return _find_violations(tables, checks, build_detail_columns)


def find_unaccepted_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each value that violates an ``accepted_values`` check, with its row count and an example record id."""
    return (
        _find_violations(
            tables,
            checks,
            lambda check: [col(check.column).cast("string").alias("bad_value")],
        )
        .groupBy("table_name", "column_name", "bad_value")
        .agg(count("*").alias("n_rows"), F.min("record_id").alias("first_record_id"))
    )


def find_orphan_keys(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each foreign key value that violates a ``relationships`` check, with its row count.

    Rows are aggregated by key before the join, so a hot key such as a placeholder id does not cause skew.
    """

    def find_orphans(check: Check) -> DataFrame:
        key = [check.column]
        child_counts = (
            tables[check.table]
            .dropna(subset=key)
            .groupBy(key)
            .agg(count("*").alias("n_rows"))
        )
        parent_keys = (
            tables[check.parent]
            .select(col(check.parent_column).alias(check.column))
            .distinct()
        )
        orphans = exclude_keys(child_counts, parent_keys)
        return orphans.select(
            *_place(check), col(check.column).alias("missing_key"), "n_rows"
        )

    return union_all(map(find_orphans, checks))


def find_conflicting_enrollments(students: DataFrame) -> DataFrame:
    """Return students with multiple roster rows, with the retained enrollment and the most severe conflict type."""

    def has_multiple_values(column: str) -> Column:
        return F.min(struct(column)) != F.max(struct(column))

    duplicate_ids = (
        students.groupBy("student_id")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    versions = students.select("student_id", "updated_at", "school_id", "grade_level")
    conflict_type = (
        when(has_multiple_values("school_id"), "school")
        .when(has_multiple_values("grade_level"), "grade")
        .when(count("*") > 1, "other")
        .otherwise("copy")
    )
    latest_school = max_by("school_id", "updated_at")
    other_schools = array_except(collect_set("school_id"), array(latest_school))
    return (
        skew_join(versions, duplicate_ids, ["student_id"])
        .distinct()
        .groupBy("student_id", "n_rows")
        .agg(
            count("*").alias("n_versions"),
            latest_school.alias("kept_school_id"),
            F.max("updated_at").alias("kept_updated_at"),
            sort_array(other_schools).alias("other_school_ids"),
            conflict_type.alias("conflict"),
        )
    )


def _canonical_string(field: StructField) -> Column:
    """Cast a column to strings that match only when the values do. Adding zero normalizes negative zero."""
    value = col(field.name)
    return (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast(
        "string"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column, plus total characters for string columns."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        column_names = array([lit(name) for name in df.columns])
        string_indices = [
            i
            for i, field in enumerate(df.schema)
            if isinstance(field.dataType, StringType)
        ]
        values = array([_canonical_string(field) for field in df.schema])
        value_counts = (
            df.select(posexplode(values).alias("no", "value"))
            .groupBy("no", "value")
            .count()
        )
        # Add a zero-count row per column so that empty tables are profiled too.
        zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
            "int(id) AS no", "0L AS count"
        )
        n_chars = zeroifnull(F.sum(length("value") * col("count")))
        return (
            union_all([value_counts, zero_counts])
            .groupBy("no")
            .agg(
                lit(table).alias("table_name"),
                get(column_names, "no").alias("column_name"),
                F.sum("count").alias("n_rows"),
                F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("n_null"),
                count("value").alias("n_distinct"),
                when(col("no").isin(string_indices), n_chars).alias("n_chars"),
            )
            .drop("no")
        )

    return union_all(profile_table(table, df) for table, df in tables.items())
