"""Arrival lag metrics, which indicate when a testing window's reports are reliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from chalkline.operators.latest import earliest
from chalkline.operators.ranks import distribution, value_at


def summarize_arrival_lags(results: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Return the late result count, 90th percentile lag and maximum lag per testing school and window.

    Results are deduplicated to their earliest delivery. If the device timestamp (``tested_at``) is null or later
    than ``loaded_at``, the lag is null and the result is counted in ``n_bad_clock``.
    """
    group_cols = ["test_school_id", "window_id"]
    tested_at = col("tested_at")
    loaded_at = col("loaded_at")
    lag = col("lag")
    lag_days = when(tested_at <= loaded_at, datediff(loaded_at, tested_at))
    deliveries = results.select(
        "result_id", "loaded_at", *group_cols, lag_days.alias("lag")
    )
    return (
        distribution(
            earliest(deliveries, ["result_id"], ["loaded_at"]), group_cols, "lag"
        )
        .groupBy(group_cols)
        .agg(
            F.sum("n_rows").alias("n_results"),
            (F.sum("n_rows") - F.sum("n_equal")).alias("n_bad_clock"),
            F.sum(when(lag > late_after_days, col("n_equal")).otherwise(0)).alias(
                "n_late"
            ),
            value_at("lag", expr("(9 * n_total + 9) DIV 10")).alias("p90_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
