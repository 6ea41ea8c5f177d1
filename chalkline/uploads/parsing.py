"""Parse uploaded CSV text into typed result rows and detect header drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    lower,
    map_from_arrays,
    nullif,
    nullifzero,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from chalkline.functions.csv_line import fields
from chalkline.operators.combine import collect_at_most
from chalkline.sources.schemas import RESULT_VALUE_TYPES

RESULT_COLUMNS = ("result_id", *RESULT_VALUE_TYPES)
MAX_ALIASES = 10_000

# Matches an optional byte-order mark and any empty lines before the header.
_PREAMBLE_PATTERN = r"\A\uFEFF?+(?:\r?\n)*+"
_NUMBER_PATTERN = r"\A-?[0-9]{1,8}(?:\.[0-9]+)?\z"


def build_alias_map(column_aliases: DataFrame) -> dict[str, str]:
    """Map each header key to its canonical column name, using a manually maintained lookup table."""
    aliases = column_aliases.select("header_key", "column_name")
    return dict(collect_at_most(aliases, MAX_ALIASES, "column aliases"))


def has_header() -> Column:
    return coalesce(~col("body").rlike(_PREAMBLE_PATTERN + r"\z"), lit(False))


def _with_header(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Keep files with a header, adding the ``header`` line, its ``names`` and their canonical names (``meanings``)."""
    alias_map = map_from_arrays(
        *(
            lit(list(items)).cast("array<string>")
            for items in (aliases, aliases.values())
        )
    )

    def resolve_alias(name: Column) -> Column:
        return try_element_at(
            alias_map, lower(regexp_replace(name, "[^A-Za-z0-9]", ""))
        )

    return (
        files.filter(has_header())
        .withColumn(
            "header",
            regexp_extract("body", _PREAMBLE_PATTERN + r"([^\n]*?)(?:\r?\n|\z)", 1),
        )
        .withColumn("names", fields(col("header")))
        .withColumn("meanings", transform("names", resolve_alias))
    )


def _extract_data_lines(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Extract the non-empty lines after each header, rebalanced so that a large file does not cause skew."""
    header_index = regexp_count(
        regexp_extract("body", _PREAMBLE_PATTERN, 0), lit(r"\n")
    )
    positions = array(
        [nullifzero(array_position("meanings", name)) for name in RESULT_COLUMNS]
    )
    file_layouts = _with_header(files, aliases).select(
        "file_id",
        "body",
        "header",
        header_index.alias("header_no"),
        array_size("names").alias("n_names"),
        positions.cast("array<int>").alias("positions"),
    )
    return (
        file_layouts.select(
            "*", posexplode(split("body", r"\r?\n")).alias("no", "line")
        )
        .filter("no > header_no AND line != ''")
        .selectExpr(
            "file_id",
            "no + 1 AS line_no",
            "line",
            "line = header AS is_header",
            "n_names",
            "positions",
        )
        .hint("rebalance")
    )


def _parse_rounded_int(text: Column) -> Column:
    """Parse a numeric string to an int, rounding half away from zero. Only the first decimal digit is needed."""
    return F.round(
        regexp_extract(text, r"\A[^.]*(?:\..)?", 0).cast("decimal(9,1)")
    ).cast("int")


def parse_lines(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Parse each data line into typed result columns or, if rejected, its raw ``line`` and a ``reason``.

    Each line is parsed as its own record, so an unclosed quote invalidates one line rather than the rest of the
    file. If two headers map to the same column, the leftmost is used.
    """
    raw_columns = {
        name: nullif(trim(try_element_at("values", col("positions")[i])), lit(""))
        for i, name in enumerate(RESULT_COLUMNS)
    }
    rejection_rules = {
        "broken_header": isnull("n_names"),
        "broken_quoting": isnull("values"),
        "wrong_field_count": array_size("values") != col("n_names"),
        "repeated_header": col("is_header"),
        "no_result_id": isnull("result_id"),
        "no_student_id": isnull("student_id"),
        "bad_score": ~col("scaled_score").rlike(_NUMBER_PATTERN),
        "bad_percentile": ~col("percentile_rank").rlike(_NUMBER_PATTERN),
    }
    typed_columns = {name: col(name) for name in RESULT_COLUMNS} | {
        "scaled_score": col("scaled_score").cast("double"),
        "percentile_rank": _parse_rounded_int(col("percentile_rank")),
    }
    is_accepted = isnull("reason")
    return (
        _extract_data_lines(files, aliases)
        .withColumn("values", fields(col("line")))
        .withColumns(raw_columns)
        .withColumn(
            "reason",
            coalesce(
                *(
                    when(condition, reason)
                    for reason, condition in rejection_rules.items()
                )
            ),
        )
        .select(
            "file_id",
            "line_no",
            *(
                when(is_accepted, value).alias(name)
                for name, value in typed_columns.items()
            ),
            when(~is_accepted, col("line")).alias("line"),
            "reason",
        )
    )


def detect_header_drift(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Report unknown, shadowed, renamed and missing columns, with file and school counts and first/last seen times."""

    def build_finding(
        drift_type: Column, header_name: Column, column_name: Column
    ) -> Column:
        return struct(
            drift_type.alias("finding"),
            header_name.alias("header_name"),
            column_name.alias("column_name"),
        )

    def classify_header(name: Column, index: Column) -> Column:
        canonical_name = col("meanings")[index]
        is_shadowed = array_position("meanings", canonical_name) <= index
        drift_type = (
            when(canonical_name.isNull(), "unknown")
            .when(is_shadowed, "shadowed")
            .when(name != canonical_name, "renamed")
        )
        return build_finding(drift_type, name, canonical_name)

    missing_columns = array_except(
        lit(sorted(set(aliases.values()))).cast("array<string>"), "meanings"
    )
    missing_findings = transform(
        missing_columns, lambda name: build_finding(lit("missing"), name, name)
    )
    findings = array_distinct(
        concat(transform("names", classify_header), missing_findings)
    )
    return (
        _with_header(files, aliases)
        .select("school_id", "received_at", inline(findings))
        .dropna(subset=["finding"])
        .groupBy("finding", "header_name", "column_name")
        .agg(
            count("*").alias("n_files"),
            count_distinct("school_id").alias("n_schools"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
