"""Join vendor corrections to the deliveries they correct."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.combine import skew_join, union_all
from chalkline.plans.merge import collect_slice_labels
from chalkline.session import checkpoint, run_in_parallel
from chalkline.sources.store import TOMBSTONE_COLUMN, Store, Table, month_label
from chalkline.streaming.sink import publish_batches

AUDIT_TABLE = "correction_audit"
_DELIVERIES_TABLE = "correction_audit_deliveries"
_CORRECTIONS_TABLE = "correction_audit_corrections"

_DELIVERY_COLUMNS = ("result_id", "loaded_at", "old_score", "old_category")
_CORRECTION_COLUMNS = (
    "result_id",
    "correction_id",
    "change_type",
    "received_at",
    "new_score",
    "new_category",
)
_AUDIT_KEY = ("correction_id", "loaded_at")


def compute_audit_changes(
    new_corrections: DataFrame,
    stored_corrections: DataFrame,
    new_deliveries: DataFrame,
    stored_deliveries: DataFrame,
    in_time_range: Column,
) -> DataFrame:
    """Compute the audit upserts and deletes caused by new corrections and deliveries.

    Both joins are inner joins, so a skewed result id can be split across tasks. A row with null delivery columns
    is written for a new correction with no match, and tombstoned when a stored correction gets a match.
    """
    new_matches = skew_join(
        new_deliveries.union(stored_deliveries).distinct(),
        new_corrections,
        ["result_id"],
        where=in_time_range,
    )
    late_matches = skew_join(
        new_deliveries,
        stored_corrections.distinct(),
        ["result_id"],
        where=in_time_range,
    )
    matches = checkpoint(
        union_all([new_matches, late_matches.withColumn("is_earlier", lit(True))])
    )
    placeholders = union_all([new_corrections, matches]).groupBy(*_CORRECTION_COLUMNS)
    placeholders = placeholders.agg(
        (count("loaded_at") > 0).alias(TOMBSTONE_COLUMN),
        bool_or("is_earlier").alias("is_earlier"),
    )
    matches = (
        matches.drop("is_earlier").distinct().withColumn(TOMBSTONE_COLUMN, lit(False))
    )
    category_changed = (col("old_category") != col("new_category")).alias(
        "category_changed"
    )
    changes = union_all(
        [matches, placeholders.filter(~col(TOMBSTONE_COLUMN) | col("is_earlier"))]
    )
    return changes.select(
        *_AUDIT_KEY,
        "result_id",
        "change_type",
        "old_score",
        "new_score",
        category_changed,
        TOMBSTONE_COLUMN
    )


def match_corrections(
    corrections: DataFrame,
    deliveries: DataFrame,
    store: Store,
    every: str | None = None,
    days_before: int = 30,
    days_after: int = 7,
) -> StreamingQuery:
    """Maintain ``correction_audit`` by joining each correction to its result's deliveries within the time range.

    An unmatched correction gets a placeholder row from its first batch until a match arrives. A stream-stream
    outer join would delay that row until the watermark passes and then drop late data. Instead, both sides are
    stored partitioned by month. Each micro-batch looks up its result ids in the months within range and appends
    the changes to the audit table.
    """
    lookback, lookahead = (
        lit(datetime.timedelta(days)) for days in (days_before, days_after)
    )
    in_time_range = col("loaded_at").between(
        col("received_at") - lookback, col("received_at") + lookahead
    )
    store.require_settings(correction_days=[days_before, days_after])
    events = union_all(
        [
            deliveries.withColumnsRenamed(
                {"scaled_score": "old_score", "benchmark_category": "old_category"}
            ),
            corrections.withColumnsRenamed(
                {"scaled_score": "new_score", "benchmark_category": "new_category"}
            ),
        ]
    ).select(*dict.fromkeys(_DELIVERY_COLUMNS + _CORRECTION_COLUMNS))

    def read_join_candidates(
        table_name: str,
        df: DataFrame,
        time_column: str,
        lookback_days: int,
        lookahead_days: int,
    ) -> DataFrame:
        days = df.select(to_date(time_column).alias("day")).distinct()
        days = days.select(
            explode(
                sequence(
                    date_sub("day", lookback_days), date_add("day", lookahead_days)
                )
            ).alias("day")
        )
        return store.read(
            table_name,
            collect_slice_labels(days, month_label("day")),
            df.select("result_id").distinct(),
        )

    def append_changes(batch_df: DataFrame) -> dict[str, Table]:
        batch_df = checkpoint(batch_df.distinct())
        new_corrections = batch_df.filter("correction_id IS NOT NULL").select(
            *_CORRECTION_COLUMNS
        )
        new_deliveries = batch_df.filter("correction_id IS NULL").select(
            *_DELIVERY_COLUMNS
        )
        stored_corrections, stored_deliveries = new_corrections.limit(
            0
        ), new_deliveries.limit(0)
        if AUDIT_TABLE in store:
            stored_corrections = read_join_candidates(
                _CORRECTIONS_TABLE, new_deliveries, "loaded_at", days_after, days_before
            )
            stored_deliveries = read_join_candidates(
                _DELIVERIES_TABLE,
                new_corrections,
                "received_at",
                days_before,
                days_after,
            )
        drafts = run_in_parallel(
            store.spark,
            lambda: store.draft_changes(
                AUDIT_TABLE,
                compute_audit_changes(
                    new_corrections,
                    stored_corrections,
                    new_deliveries,
                    stored_deliveries,
                    in_time_range,
                ),
                _AUDIT_KEY,
            ),
            lambda: store.draft_slices(
                _CORRECTIONS_TABLE, new_corrections, month_label("received_at")
            ),
            lambda: store.draft_slices(
                _DELIVERIES_TABLE, new_deliveries, month_label("loaded_at")
            ),
        )
        return dict(
            zip(
                (AUDIT_TABLE, _CORRECTIONS_TABLE, _DELIVERIES_TABLE),
                drafts,
                strict=True,
            )
        )

    return publish_batches(events, store, "corrections", append_changes, every)


def correction_audit(store: Store) -> DataFrame:
    """Return each correction's score and category changes; ``loaded_at`` is null for unmatched corrections."""
    return store.read(AUDIT_TABLE)
