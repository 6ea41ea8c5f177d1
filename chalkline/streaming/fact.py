"""Append each result delivery to the fact table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.combine import exclude_keys
from chalkline.session import scratch_table
from chalkline.sources.store import Store, Table, month_label
from chalkline.streaming.sink import publish_batches
from chalkline.warehouse.current import current_roster
from chalkline.warehouse.marts import delivery_fact

DELIVERIES_TABLE = "fct_result_deliveries"


def ingest_results(
    deliveries: DataFrame,
    students: DataFrame,
    windows: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``fct_result_deliveries``, deduplicating by result id and load time however late a duplicate arrives.

    Streaming deduplication would need unbounded state or would drop late data. A duplicate has the same load
    time as its original, so each micro-batch is instead anti-joined against the stored rows in its time range.
    The roster is read once, at startup.
    """
    roster = scratch_table(current_roster(students, "school_id"), "roster")
    label = month_label("loaded_at")
    dedup_keys = ["result_id", "loaded_at"]
    time_bounds = F.min("loaded_at").cast("string"), F.max("loaded_at").cast("string")

    def append_new_deliveries(batch_df: DataFrame) -> dict[str, Table]:
        new_deliveries = batch_df.drop("test_school_id", "tested_at").distinct()
        if DELIVERIES_TABLE in store:
            months, min_loaded_at, max_loaded_at = batch_df.agg(
                collect_set(label), *time_bounds
            ).first()
            stored_deliveries = store.read(DELIVERIES_TABLE, months).filter(
                col("loaded_at").between(min_loaded_at, max_loaded_at)
            )
            new_deliveries = exclude_keys(
                new_deliveries, stored_deliveries.select(dedup_keys)
            )
        return {
            DELIVERIES_TABLE: store.draft_slices(
                DELIVERIES_TABLE, delivery_fact(new_deliveries, roster, windows), label
            )
        }

    return publish_batches(deliveries, store, "fact", append_new_deliveries, every)
