"""Incremental batch loads. Each is safe to rerun or to interrupt at any point."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    input_file_name,
    isnotnull,
    lit,
    xxhash64,
)

from chalkline import rules
from chalkline.operators.combine import skew_join, union_all
from chalkline.operators.latest import latest
from chalkline.plans.merge import collect_slice_labels, upsert
from chalkline.session import checkpoint, run_in_parallel
from chalkline.sources.schemas import LONG, MOMENT, RESULT_VALUE_TYPES
from chalkline.sources.store import Store, Table, slice_label
from chalkline.warehouse.current import current_roster
from chalkline.warehouse.marts import delivery_fact
from chalkline.warehouse.models import Warehouse
from chalkline.warehouse.reports import TREND_KEY, compute_trend_metrics
from chalkline.warehouse.tallies import MEASURES, merge_aggregates, negate_aggregates

CURRENT_FACT = "fct_current_results"
CORRECTED_TABLE = "corrected_results"
HISTORY_TABLE = "result_history"
TREND_AGGREGATES = "trend_tallies"
TRENDS = "rpt_current_trends"
_AGGREGATES_AT_WATERMARK = "trend_tallies_at_mark"

_TERM_COLUMNS = ("school_year", "window_id")

# Ordering that selects a result's current version. Nulls sort lowest, so corrections always override deliveries.
_PRECEDENCE_COLUMNS = {"issued_at": MOMENT, "correction_id": LONG, "loaded_at": MOMENT}


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def filter_arrived_before(
    feed: DataFrame, cutoff: str | None, arrival_col: str = "loaded_at"
) -> DataFrame:
    """Return the rows that arrived strictly before ``cutoff``, or all rows if it is ``None``."""
    return (
        feed
        if cutoff is None
        else feed.filter(col(arrival_col) < _timestamp_literal(cutoff))
    )


def _max_arrival_time(feed: DataFrame, arrival_col: str) -> str | None:
    return feed.select(F.max(arrival_col).cast("string")).first()[0]


def _read_since_watermark(
    store: Store, watermark_key: str, feed: DataFrame, arrival_col: str
) -> tuple[DataFrame, dict[str, str | None]]:
    """Return the rows that arrived since the stored watermark, and the watermark update to publish after loading.

    The lower bound is inclusive, in case more rows with the watermark's timestamp arrived after the last run.
    """
    watermark = store.notes.get(watermark_key)
    if watermark:
        feed = feed.filter(col(arrival_col) >= _timestamp_literal(watermark))
    return feed, {watermark_key: _max_arrival_time(feed, arrival_col) or watermark}


def load_fact(
    store: Store, feed: DataFrame, students: DataFrame, windows: DataFrame
) -> None:
    """Upsert the deliveries that arrived since the last run into the fact table, keyed by result id.

    The table covers all school years and is partitioned by year and window. Each result is attributed to the
    student's school in the roster at load time.
    """
    new_rows, watermark_update = _read_since_watermark(
        store, "fact_loaded_through", feed, "loaded_at"
    )
    to_fact = partial(
        delivery_fact, students=current_roster(students, "school_id"), windows=windows
    )
    rows = new_rows.select("result_id", *RESULT_VALUE_TYPES, "loaded_at")
    draft = upsert(
        store,
        CURRENT_FACT,
        rows,
        "result_id",
        ["loaded_at"],
        slice_label(*_TERM_COLUMNS),
        to_fact,
    )
    store.publish({CURRENT_FACT: draft}, **watermark_update)


def _merge_versions(
    store: Store, versions: DataFrame, arrival_col: str, is_void: Column
) -> None:
    new_rows, watermark_update = _read_since_watermark(
        store, f"corrected_by_{arrival_col}", versions, arrival_col
    )
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _PRECEDENCE_COLUMNS.items()
        if name not in new_rows.columns
    }
    rows = new_rows.withColumns(missing_cols).select(
        "result_id", *RESULT_VALUE_TYPES, *_PRECEDENCE_COLUMNS, is_void.alias("is_void")
    )
    draft = upsert(
        store,
        CORRECTED_TABLE,
        rows,
        "result_id",
        list(_PRECEDENCE_COLUMNS),
        slice_label(*_TERM_COLUMNS),
    )
    store.publish({CORRECTED_TABLE: draft}, **watermark_update)


def load_originals(store: Store, feed: DataFrame) -> None:
    """Upsert new deliveries into the corrected results. A redelivery replaces a delivery, but never a correction."""
    _merge_versions(store, feed, "loaded_at", lit(False))


def apply_corrections(store: Store, corrections: DataFrame) -> None:
    """Upsert the corrections received since the last run, keeping the latest issued regardless of arrival order.

    A void is kept as a tombstone, so that an older, late-arriving rescore cannot restore the result.
    """
    _merge_versions(store, corrections, "received_at", col("change_type") == "void")


def corrected_results(store: Store) -> DataFrame:
    """Return the current non-void results, each with the id of the applied correction, if any."""
    return (
        store.read(CORRECTED_TABLE)
        .filter("NOT is_void")
        .drop("issued_at", "loaded_at", "is_void")
    )


def backfill_history(store: Store, deliveries: DataFrame) -> None:
    """Merge deliveries into the history table, keeping the latest per result id within each year and window.

    Only the year and window partitions present in ``deliveries`` are read and rewritten. Each row records the
    ``load_no`` of the run that loaded it, and ties are resolved in favor of the later run.
    """
    load_no = store.notes.get("n_history_loads", 0) + 1
    label = slice_label(*_TERM_COLUMNS)
    rows = deliveries.withColumn("load_no", lit(load_no))
    affected_slices = []
    if HISTORY_TABLE in store:
        affected_slices = collect_slice_labels(
            checkpoint(deliveries.select(*_TERM_COLUMNS).distinct()), label
        )
        rows = union_all([rows, store.read(HISTORY_TABLE, affected_slices)])
    merged = latest(rows, [*_TERM_COLUMNS, "result_id"], ["loaded_at", "load_no"])
    store.publish(
        {
            HISTORY_TABLE: store.draft_slices(
                HISTORY_TABLE, merged, label, affected_slices
            )
        },
        n_history_loads=load_no,
    )


def summarize_backfill(store: Store, previous_snapshot: Table) -> DataFrame:
    """Summarize the last load's changes per year and window by comparing the stored files before and after it."""
    key_cols = [*_TERM_COLUMNS, "result_id"]
    path_hash = xxhash64(input_file_name())
    is_new = col("load_no") == store.notes["n_history_loads"]
    comparison = (
        union_all(
            [
                store.open(previous_snapshot).select(
                    *key_cols, path_hash.alias("old_file")
                ),
                store.read(HISTORY_TABLE).select(
                    *key_cols, path_hash.alias("new_file"), is_new.alias("is_new")
                ),
            ]
        )
        .groupBy(key_cols)
        .agg(*(F.max(name).alias(name) for name in ("old_file", "new_file", "is_new")))
    )
    return comparison.groupBy(*_TERM_COLUMNS).agg(
        count("old_file").alias("n_before"),
        count("new_file").alias("n_after"),
        count_if(isnotnull("old_file") & col("is_new")).alias("n_replaced"),
        bool_or(~equal_null("old_file", "new_file")).alias("rewritten"),
    )


def refresh_trends(
    store: Store, sources: Mapping[str, DataFrame], school_year: str = rules.SCHOOL_YEAR
) -> None:
    """Incrementally update the stored proficiency report with the results loaded since the last refresh.

    Late results are merged into aggregates stored alongside the report, which avoids double rounding. Results stay
    in the cell they were first counted in; rebuild to pick up roster changes. More rows may arrive with the
    watermark's timestamp, so the aggregates for that timestamp are retracted and recomputed.
    """
    store.require_settings(trends_year=school_year)
    new_rows, watermark_update = _read_since_watermark(
        store, "trends_loaded_through", sources["assessment_results"], "loaded_at"
    )
    if new_rows.count() == store.notes.get("trends_rows_at_mark"):
        return

    def aggregate_results(results: DataFrame) -> DataFrame:
        warehouse = Warehouse({**sources, "assessment_results": results}, school_year)
        return warehouse.school_tallies(*TREND_KEY).select(*TREND_KEY, *MEASURES)

    label = slice_label("window_label")
    rows_at_watermark = new_rows.filter(
        col("loaded_at") == _timestamp_literal(*watermark_update.values())
    )
    retractions = (
        [negate_aggregates(store.read(_AGGREGATES_AT_WATERMARK))]
        if _AGGREGATES_AT_WATERMARK in store
        else []
    )
    aggregates = checkpoint(union_all([aggregate_results(new_rows), *retractions]))
    affected_slices = collect_slice_labels(aggregates, label)
    if TREND_AGGREGATES in store:
        aggregates = merge_aggregates(
            union_all([aggregates, store.read(TREND_AGGREGATES, affected_slices)]),
            TREND_KEY,
        ).filter("n > 0")
    report = compute_trend_metrics(
        skew_join(aggregates, Warehouse(sources)["dim_school"], ["school_id"])
    )
    *drafts, n_at_watermark = run_in_parallel(
        store.spark,
        lambda: store.draft_slices(
            TREND_AGGREGATES, aggregates, label, affected_slices
        ),
        lambda: store.draft_slices(TRENDS, report, label, affected_slices),
        lambda: store.draft(
            _AGGREGATES_AT_WATERMARK, aggregate_results(rows_at_watermark)
        ),
        rows_at_watermark.count,
    )
    table_names = TREND_AGGREGATES, TRENDS, _AGGREGATES_AT_WATERMARK
    store.publish(
        dict(zip(table_names, drafts, strict=True)),
        trends_rows_at_mark=n_at_watermark,
        **watermark_update,
    )


def find_restated_cells(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the report cells that are new or whose result count changed, with their old and new metrics."""
    metrics = ("n_assessments", "avg_scaled_score", "pct_proficient")
    old_df, new_df = (
        report.selectExpr(
            *TREND_KEY, *(f"{name} AS {prefix}_{name}" for name in metrics)
        )
        for prefix, report in {"old": old_report, "new": new_report}.items()
    )
    return (
        skew_join(new_df, old_df, TREND_KEY, "left", nulls_match=True)
        .filter(~equal_null("old_n_assessments", "new_n_assessments"))
        .select(
            *TREND_KEY,
            *(f"{prefix}_{name}" for name in metrics for prefix in ("old", "new")),
        )
    )
