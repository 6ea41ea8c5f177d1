"""Alerts for students who enter or leave the intervention bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct, when
from pyspark.sql.streaming import StreamingQuery

from chalkline import rules
from chalkline.functions.scoring import has_valid_category, is_at_risk
from chalkline.operators.latest import pivot_latest
from chalkline.sources.store import TOMBSTONE_COLUMN, Store, Table
from chalkline.streaming.sink import publish_batches
from chalkline.warehouse.current import SEASONS, get_recency_columns
from chalkline.warehouse.reports import STUDENT_SUBJECT_KEY

ALERTS_TABLE = "risk_alerts"


def _compute_alerts(season_results: DataFrame) -> DataFrame:
    """Compare each result with the previous window that has one; emit a tombstone if the risk status is unchanged."""
    seasons = list(SEASONS)
    transitions = [
        struct(
            col(season).alias("now"), coalesce(*reversed(seasons[:i])).alias("before")
        )
        for i, season in enumerate(seasons[1:], start=1)
    ]
    is_at_risk_now = is_at_risk("now.benchmark_category")
    return (
        season_results.select(*STUDENT_SUBJECT_KEY, inline(array(transitions)))
        .dropna(subset=["now", "before"])
        .select(
            *STUDENT_SUBJECT_KEY,
            "now.window_id",
            when(is_at_risk_now, "entered").otherwise("left").alias("alert"),
            "now.result_id",
            "now.benchmark_category",
            col("before.window_id").alias("previous_window_id"),
            col("before.benchmark_category").alias("previous_category"),
            (is_at_risk_now == is_at_risk("before.benchmark_category")).alias(
                TOMBSTONE_COLUMN
            ),
        )
    )


def raise_risk_alerts(
    deliveries: DataFrame,
    store: Store,
    school_year: str = rules.SCHOOL_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``risk_alerts``, inserting, updating or deleting alerts as late or resent results arrive.

    The streaming state is one fixed-size row per student and subject, holding the latest result of each window.
    Each micro-batch emits the updated state rows and writes alerts only for those.
    """
    window_column = col("window_id")
    valid_deliveries = deliveries.dropna(subset=list(STUDENT_SUBJECT_KEY)).filter(
        (col("school_year") == school_year)
        & window_column.isin(*rules.MAIN_WINDOWS)
        & has_valid_category()
    )
    season_filters = {
        season: window_column == window_id for season, window_id in SEASONS.items()
    }
    value_columns = ["window_id", "benchmark_category"]
    season_results = pivot_latest(
        valid_deliveries,
        STUDENT_SUBJECT_KEY,
        get_recency_columns(valid_deliveries),
        value_columns,
        season_filters,
    )
    store.require_settings(alerts_year=school_year)

    def upsert_alerts(batch_df: DataFrame) -> dict[str, Table]:
        return {
            ALERTS_TABLE: store.draft_changes(
                ALERTS_TABLE,
                _compute_alerts(batch_df),
                [*STUDENT_SUBJECT_KEY, "window_id"],
            )
        }

    return publish_batches(season_results, store, "alerts", upsert_alerts, every)
