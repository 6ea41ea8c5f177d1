"""Monitor the result feed for schools with a high rate of data quality failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.scoring import has_valid_category, has_valid_score, is_true
from chalkline.operators.combine import skew_join, union_all
from chalkline.plans.merge import collect_slice_labels
from chalkline.session import scratch_table
from chalkline.sources.store import Store, Table, month_label
from chalkline.streaming.sink import publish_batches
from chalkline.warehouse.tallies import sum_measures

DAILY_COUNTS_TABLE = "feed_quality"


def monitor_feed(
    deliveries: DataFrame,
    students: DataFrame,
    store: Store,
    every: str | None = None,
    min_rows: int = 20,
    max_bad_pct: float = 10,
) -> StreamingQuery:
    """Maintain ``feed_quality``: invalid row counts and an alert flag per load date and testing school.

    Each micro-batch adds to the stored counts of the affected months, so late-arriving rows are always counted.
    """
    known_students = scratch_table(
        students.selectExpr("student_id", "true AS is_known").distinct(), "roster"
    )
    label = month_label("load_date")
    failure_conditions = {
        "n_bad_score": ~is_true(has_valid_score()),
        "n_bad_category": ~is_true(has_valid_category()),
        "n_unknown_student": isnull("is_known"),
    }
    count_conditions = {
        "n_rows": lit(True),
        **failure_conditions,
        "n_bad_rows": greatest(*failure_conditions.values()),
    }
    should_alert = (col("n_rows") >= min_rows) & (
        100 * col("n_bad_rows") > max_bad_pct * col("n_rows")
    )

    def update_daily_counts(batch_df: DataFrame) -> dict[str, Table]:
        dated_df = batch_df.withColumn("load_date", to_date("loaded_at"))
        affected_months = []
        counts = skew_join(
            dated_df, known_students, ["student_id"], "left"
        ).withColumns(
            {
                name: condition.cast("bigint")
                for name, condition in count_conditions.items()
            }
        )
        if DAILY_COUNTS_TABLE in store:
            affected_months = collect_slice_labels(dated_df, label)
            counts = union_all(
                [counts, store.read(DAILY_COUNTS_TABLE, affected_months)]
            )
        daily_counts = (
            counts.groupBy("load_date", "test_school_id")
            .agg(*sum_measures(list(count_conditions)))
            .withColumn("alert", should_alert)
        )
        return {
            DAILY_COUNTS_TABLE: store.draft_slices(
                DAILY_COUNTS_TABLE, daily_counts, label, affected_months
            )
        }

    return publish_batches(deliveries, store, "monitor", update_daily_counts, every)
