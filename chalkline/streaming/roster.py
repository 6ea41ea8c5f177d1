"""The current roster, kept up to date from the student system's change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chalkline.enrollment.timeline import STATE_COLUMNS
from chalkline.operators.latest import latest
from chalkline.sources.store import TOMBSTONE_COLUMN, Store, Table
from chalkline.streaming.sink import publish_batches

ROSTER_TABLE = "current_roster"


def maintain_roster(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_roster`` with one row per enrolled student, using the latest change by effective date.

    The streaming state holds each student's latest change, including withdrawals, so an out-of-order change neither
    overwrites a newer one nor restores a withdrawn student. Each micro-batch writes one row per affected student.
    """
    order_by = ["effective_date", "change_id"]
    latest_changes = latest(
        changes.select("student_id", *STATE_COLUMNS, *order_by, "change_type"),
        ["student_id"],
        order_by,
    )

    def apply_changes(batch_df: DataFrame) -> dict[str, Table]:
        batch_df = batch_df.withColumn(
            TOMBSTONE_COLUMN, col("change_type") == "withdraw"
        ).drop("change_type")
        return {
            ROSTER_TABLE: store.draft_changes(ROSTER_TABLE, batch_df, ["student_id"])
        }

    return publish_batches(latest_changes, store, "roster", apply_changes, every)
