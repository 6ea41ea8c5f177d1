"""Live proficiency metrics per testing school, corrected when a result is resent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.scoring import has_valid_score
from chalkline.operators.combine import (
    prefilter_by_keys,
    skew_join,
    union_all,
    filter_by_keys,
)
from chalkline.session import scratch_table
from chalkline.sources.store import TOMBSTONE_COLUMN, Store, Table
from chalkline.streaming.sink import publish_batches
from chalkline.warehouse.tallies import (
    MEASURES,
    merge_aggregates,
    negate_aggregates,
    to_partial_aggregates,
    unrounded_metrics,
)

PROFICIENCY_TABLE = "live_proficiency"
_DELIVERIES_TABLE = "live_proficiency_deliveries"
_CELL_KEY = ("test_school_id", "school_year", "subject_id", "window_id")


def _select_metric_inputs(deliveries: DataFrame) -> DataFrame:
    """Pack the metric inputs into a ``delivery`` struct whose maximum per result is the latest delivery."""
    score = when(has_valid_score(), col("scaled_score")).alias("scaled_score")
    return deliveries.select(
        "result_id",
        struct("loaded_at", *_CELL_KEY, score, "benchmark_category").alias("delivery"),
    )


def _compute_metric_deltas(
    new_deliveries: DataFrame, stored_deliveries: DataFrame
) -> DataFrame:
    """Compute the partial aggregate deltas contributed by ``new_deliveries``.

    Most results are delivered once and are simply added. Resent results are detected from the ids alone, and
    only their deliveries are compared.
    """
    stored_deliveries = prefilter_by_keys(
        stored_deliveries, new_deliveries.select("result_id")
    )
    combined_df = new_deliveries.withColumn("is_new", lit(True)).union(
        stored_deliveries.withColumn("is_new", lit(False))
    )
    result_ids = combined_df.groupBy("result_id").agg(
        ((count("*") > 1) & bool_or("is_new")).alias("is_resent")
    )
    resent_df = scratch_table(
        filter_by_keys(
            combined_df,
            scratch_table(result_ids.filter("is_resent").select("result_id"), "ids"),
        ),
        "resent",
    )
    latest_df = resent_df.groupBy("result_id").agg(
        F.max("delivery").alias("now"),
        F.max(when(~col("is_new"), col("delivery"))).alias("before"),
    )
    additions = new_deliveries.select("delivery.*").union(latest_df.select("now.*"))
    retractions = (
        resent_df.filter("is_new")
        .select("delivery.*")
        .union(latest_df.dropna(subset=["before"]).select("before.*"))
    )
    return merge_aggregates(
        union_all(
            [
                to_partial_aggregates(additions),
                negate_aggregates(to_partial_aggregates(retractions)),
            ]
        ),
        _CELL_KEY,
    )


def track_proficiency(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_proficiency``, counting each result once with the values of its latest delivery.

    Each micro-batch adds its results and retracts their previous contributions from the groups they were in.
    A result may be resent at any time, so deliveries are persisted in a table rather than in streaming state,
    and are published atomically with the metrics. Only the groups that change are written.
    """
    if PROFICIENCY_TABLE in store and _DELIVERIES_TABLE not in store:
        raise ValueError(
            f"{store.root} has figures but not the deliveries behind them; use a new folder"
        )

    def apply_changes(batch_df: DataFrame) -> dict[str, Table]:
        deliveries_draft = store.draft(
            _DELIVERIES_TABLE, batch_df.sortWithinPartitions("result_id")
        )
        new_deliveries = store.open(deliveries_draft)
        aggregates = scratch_table(
            _compute_metric_deltas(
                new_deliveries,
                (
                    store.read(_DELIVERIES_TABLE)
                    if _DELIVERIES_TABLE in store
                    else new_deliveries.limit(0)
                ),
            ),
            "cells",
        )
        if PROFICIENCY_TABLE in store:
            stored_metrics = store.read(
                PROFICIENCY_TABLE, keys=aggregates.select("test_school_id").distinct()
            )
            aggregates = merge_aggregates(
                union_all(
                    [
                        aggregates,
                        skew_join(
                            stored_metrics,
                            aggregates,
                            _CELL_KEY,
                            "semi",
                            nulls_match=True,
                        ),
                    ]
                ),
                _CELL_KEY,
            )
        metrics = aggregates.select(
            *_CELL_KEY,
            *unrounded_metrics(),
            *MEASURES[1:],
            (col("n") == 0).alias(TOMBSTONE_COLUMN),
        )
        return {
            PROFICIENCY_TABLE: store.draft_changes(
                PROFICIENCY_TABLE, metrics, _CELL_KEY
            ),
            _DELIVERIES_TABLE: store.appended(_DELIVERIES_TABLE, deliveries_draft),
        }

    return publish_batches(
        _select_metric_inputs(deliveries), store, "proficiency", apply_changes, every
    )


def live_proficiency(store: Store) -> DataFrame:
    """Return the current metrics without the underlying partial aggregates."""
    return store.read(PROFICIENCY_TABLE).drop(*MEASURES[1:])
