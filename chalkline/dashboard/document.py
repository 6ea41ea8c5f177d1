"""The JSON document that the dashboard loads. It holds aggregates and the top rows of the at-risk roster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    isnotnull,
    map_from_entries,
    schema_of_variant,
    sort_array,
    struct,
    when,
)

from chalkline.dashboard import datasets
from chalkline.operators.combine import union_all
from chalkline.operators.ranks import top_k_per_group
from chalkline.rules import TOP_AT_RISK
from chalkline.session import checkpoint, run_in_parallel
from chalkline.sources.json_document import RECORD_TYPE, read_document, write_document
from chalkline.warehouse.marts import join_known_schools, join_students_to_schools
from chalkline.warehouse.models import Warehouse
from chalkline.warehouse.reports import TREND_CELL_COLUMNS, compute_trend_metrics
from chalkline.warehouse.summaries import roster_order, get_top_at_risk
from chalkline.warehouse.tallies import merge_aggregates

FILE_NAME = "dashboard_data.json"
OBJECT_SECTIONS = ("meta", "kpis")
LIST_SECTIONS = ("trends", "benchmark_mix", "drill", "growth_flags", "at_risk_top")


def get_section_sort_orders() -> dict[str, list[Column]]:
    keys = (
        datasets.TREND_KEY,
        datasets.MIX_KEY,
        datasets.DRILL_KEY,
        datasets.GROWTH_FLAG_KEY,
    )
    return dict(
        zip(
            LIST_SECTIONS,
            [*([asc_nulls_last(name) for name in key] for key in keys), roster_order()],
            strict=True,
        )
    )


def build_sections(
    warehouse: Warehouse, group_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build an unsorted DataFrame for each document section, optionally grouped by the school columns ``group_cols``.

    A single aggregation pass feeds the header, the KPIs and every list section except those that compare two windows.
    """
    aggregates, growth, at_risk = run_in_parallel(
        warehouse.spark,
        lambda: checkpoint(warehouse.result_tallies(*datasets.AGGREGATION_KEY)),
        lambda: checkpoint(warehouse.growth_tallies()),
        lambda: warehouse.urgent_rows(TOP_AT_RISK, group_cols),
    )
    _, students, schools = warehouse.star()
    half_even = warehouse.half_even
    latest_window = warehouse.period.latest
    school_aggregates = join_known_schools(aggregates, schools)
    window_aggregates = school_aggregates.dropna(subset=["window_id"])
    if group_cols:
        aggregates = school_aggregates
        students = join_students_to_schools(students, schools)
        at_risk = top_k_per_group(
            at_risk, TOP_AT_RISK, group_cols, *roster_order()
        ).drop("place")
    else:
        at_risk = get_top_at_risk(at_risk)

    subjects = datasets.get_subject_names(warehouse["subjects"]).agg(
        map_from_entries(sort_array(collect_list(struct("subject_id", "subject_name"))))
    )
    header = datasets.header(
        aggregates, students, schools, warehouse.school_year, group_cols
    )
    growth_with_all_groups = (
        union_all([growth, schools.select(*group_cols)]) if group_cols else growth
    )
    return {
        "meta": header.withColumn("subjects", subjects.scalar()),
        "kpis": datasets.headline(
            aggregates, growth_with_all_groups, half_even, latest_window, group_cols
        ),
        "trends": datasets.trends(
            compute_trend_metrics(
                merge_aggregates(window_aggregates, TREND_CELL_COLUMNS), half_even
            ),
            half_even,
        ),
        "benchmark_mix": datasets.benchmark_mix(window_aggregates),
        "drill": datasets.drill(window_aggregates, half_even, latest_window),
        "growth_flags": datasets.growth_flags(growth),
        "at_risk_top": at_risk,
    }


def write_dashboard(warehouse: Warehouse, path: str) -> None:
    """Write the document for the warehouse's school year, overwriting any existing one."""
    sections = build_sections(warehouse)
    list_sections = {
        name: sections[name].orderBy(sort_order)
        for name, sort_order in get_section_sort_orders().items()
    }
    write_document(
        path, {name: sections[name] for name in OBJECT_SECTIONS}, list_sections
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a document as rows of ``section``, ``item_no`` and ``fields``. Fails on invalid JSON."""
    return read_document(spark, path, OBJECT_SECTIONS, LIST_SECTIONS)


def flatten_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten document records to one row per value, in ``number_value`` or ``text_value`` (both null for a null).

    The subject name map nested in ``meta`` becomes its own section. ``passthrough_cols`` are carried over from
    the records as the leading columns.
    """
    is_nested = col("name") == "subjects"
    value = col("value")
    nested = explode_outer(when(is_nested, col("own").cast(RECORD_TYPE))).alias(
        "inner_name", "inner"
    )
    is_text = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return (
        records.select(
            *passthrough_cols,
            "section",
            "item_no",
            explode("fields").alias("name", "own"),
        )
        .select("*", nested)
        .filter(~is_nested | isnotnull("inner_name"))
        .withColumn("value", when(is_nested, col("inner")).otherwise(col("own")))
        .select(
            *passthrough_cols,
            when(is_nested, col("name")).otherwise(col("section")).alias("section"),
            "item_no",
            coalesce("inner_name", "name").alias("field_name"),
            when(~is_text, value.cast("double")).alias("number_value"),
            when(is_text, value.cast("string")).alias("text_value"),
        )
    )
