"""Enrollment history and point-in-time lookups built from the change log.

Changes are first deduplicated to the last one entered per student and day. This is done with an aggregation,
so downstream window functions see at most one row per student and calendar day.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    month,
    stack,
    struct,
    when,
)

from chalkline import rules
from chalkline.operators.combine import collect_at_most, skew_join
from chalkline.operators.latest import latest, pivot_latest

STATE_COLUMNS = ("school_id", "grade_level", *rules.SUPPORT_FLAGS)
MAX_WINDOWS = 366

# School changes in July and August are promotions and summer moves, not mid-year transfers.
SUMMER_MONTHS = (7, 8)


def _student_date_window() -> WindowSpec:
    return Window.partitionBy("student_id").orderBy("effective_date")


def _is_enrolled() -> Column:
    return (col("change_type") != "withdraw").alias("is_enrolled")


def get_latest_daily_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change per student and day, with ``is_enrolled`` and the given columns."""
    keys = ["student_id", "effective_date"]
    return latest(
        changes.select(*keys, "change_id", _is_enrolled(), *columns),
        keys,
        ["change_id"],
    )


def build_scd2_versions(changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per student and continuous enrollment period with the same school, grade and flags.

    ``valid_to`` is exclusive, and null for the current version.
    """
    state = when(col("is_enrolled"), struct(*STATE_COLUMNS))
    return (
        get_latest_daily_changes(changes, *STATE_COLUMNS)
        .withColumn(
            "is_unchanged", state.eqNullSafe(lag(state).over(_student_date_window()))
        )
        .filter("NOT is_unchanged")
        .withColumns(
            {
                "valid_to": lead("effective_date").over(_student_date_window()),
                "version_no": count_if("is_enrolled")
                .over(_student_date_window())
                .cast("int"),
            }
        )
        .filter("is_enrolled")
        .selectExpr(
            "student_id",
            "version_no",
            *STATE_COLUMNS,
            "effective_date AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def get_window_dates(windows: DataFrame) -> dict[str, datetime.date]:
    """Return the nominal test date for each of the year's testing windows."""
    return dict(
        collect_at_most(
            windows.select("window_id", "test_date"), MAX_WINDOWS, "testing windows"
        )
    )


def enrolled_at_windows(
    changes: DataFrame, window_dates: Mapping[str, datetime.date]
) -> DataFrame:
    """Return the enrolled students and their state as of each testing window's date, using a single shuffle."""
    if not window_dates:
        return changes.selectExpr(
            "student_id", "string(NULL) AS window_id", *STATE_COLUMNS
        ).limit(0)
    conditions = {
        f"day_{i}": col("effective_date") <= lit(day)
        for i, day in enumerate(window_dates.values())
    }
    states = pivot_latest(
        changes.select("*", _is_enrolled()),
        ["student_id"],
        ["effective_date", "change_id"],
        ["is_enrolled", *STATE_COLUMNS],
        conditions,
    )
    state_by_window = map_from_arrays(lit(list(window_dates)), array(*conditions))
    return (
        states.select(
            "student_id", explode(state_by_window).alias("window_id", "state")
        )
        .filter("state.is_enrolled")
        .select("student_id", "window_id", *(f"state.{name}" for name in STATE_COLUMNS))
    )


def with_state_as_of(events: DataFrame, changes: DataFrame, date_col: str) -> DataFrame:
    """Add the student's enrollment ``status`` and state to each event, as of the date in ``date_col``.

    Each student's changes are converted to non-overlapping date ranges, so an event matches at most one.
    """
    is_enrolled = col("is_enrolled")
    event_date = col(date_col)
    ranges = get_latest_daily_changes(changes, *STATE_COLUMNS).select(
        "student_id",
        "effective_date",
        lead("effective_date").over(_student_date_window()).alias("next_date"),
        is_enrolled,
        *(when(is_enrolled, col(name)).alias(name) for name in STATE_COLUMNS),
    )
    in_range = (event_date >= col("effective_date")) & (
        isnull("next_date") | (event_date < col("next_date"))
    )
    status = (
        when(event_date.isNull(), "no_date")
        .when(is_enrolled, "enrolled")
        .when(~is_enrolled, "withdrawn")
        .otherwise("no_record")
    )
    joined = skew_join(events, ranges, ["student_id"], "left", where=in_range)
    return joined.select(*events.columns, status.alias("status"), *STATE_COLUMNS)


def count_transfers(changes: DataFrame, schools: DataFrame) -> DataFrame:
    """Count mid-year transfers and reverse transfers per school pair, including those with a withdrawal in between."""
    pair_cols = ["from_school_id", "to_school_id"]
    transfers = (
        get_latest_daily_changes(changes, "school_id")
        .filter("is_enrolled AND school_id IS NOT NULL")
        .withColumn("previous", lag("school_id").over(_student_date_window()))
        .filter(
            (col("previous") != col("school_id"))
            & ~month("effective_date").isin(*SUMMER_MONTHS)
        )
    )
    # Also emit each transfer under the reversed school pair, with a null student_id, to compute n_reverse.
    both_directions = stack(
        lit(2),
        "previous",
        "school_id",
        "student_id",
        "school_id",
        "previous",
        lit(None),
    )
    transfer_counts = (
        transfers.select(both_directions.alias(*pair_cols, "student_id"))
        .groupBy(pair_cols)
        .agg(
            count("student_id").alias("n_transfers"),
            count_distinct("student_id").alias("n_students"),
            count_if(isnull("student_id")).alias("n_reverse"),
        )
        .filter("n_transfers > 0")
    )
    with_districts = transfer_counts
    for side in ("from", "to"):
        districts = schools.selectExpr(
            f"school_id AS {side}_school_id", f"district_id AS {side}_district"
        )
        with_districts = skew_join(
            with_districts, districts, [f"{side}_school_id"], "left"
        )
    return with_districts.selectExpr(
        *transfer_counts.columns, "from_district = to_district AS same_district"
    )
