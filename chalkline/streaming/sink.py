"""A streaming sink that publishes each micro-batch to a store exactly once."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.sources.files import FileSystem
from chalkline.sources.store import Store, Table


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind the batch to the job's session, since a stateful stream's session disables adaptive query execution."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    rebound_df = spark.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    draft_changes: Callable[[DataFrame], Mapping[str, Table]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the drafts staged by ``draft_changes`` for each micro-batch.

    The query runs every ``trigger_interval`` (e.g. ``"1 minute"``) or, if unset, processes available data and stops.

    The batch id is committed atomically with the drafts, making the sink idempotent. If the job fails after that
    commit but before Spark checkpoints the batch as complete, the replayed batch is detected and skipped.
    """
    batch_id_key = f"{job_name}_batch"
    checkpoint_dir = f"{store.root}/_checkpoints/{job_name}"
    if batch_id_key in store.notes and not FileSystem(store.spark).last_match(
        f"{checkpoint_dir}/offsets"
    ):
        raise ValueError(
            f"{checkpoint_dir} is missing; without it the {job_name} stream would count its input again"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(batch_id_key, -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        drafts = draft_changes(_rebind_to_session(batch_df, store.spark))
        store.publish(drafts, **{batch_id_key: batch_id})
        for name in drafts:
            store.compact(name)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
