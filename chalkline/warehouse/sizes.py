"""Compute expected row counts for the warehouse tables in one scan of the results, without a self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from chalkline.functions.scoring import is_at_risk
from chalkline.operators.combine import skew_join
from chalkline.sources.tables import row_counts
from chalkline.warehouse.models import FACT, Warehouse
from chalkline.warehouse.reports import STUDENT_SUBJECT_KEY, TREND_KEY
from chalkline.warehouse.tallies import sum_measures


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for all eight tables, multiplying per-key counts to size report joins."""
    results, students, schools = warehouse.star()
    window_id = col("window_id")
    period = warehouse.period
    key_counts = results.groupBy(*STUDENT_SUBJECT_KEY, "window_id").agg(
        count("*").alias("n"), count_if(is_at_risk()).alias("n_at_risk")
    )
    n_baseline = when(
        (window_id == period.baseline) & isnotnull("subject_id"), col("n")
    ).otherwise(0)
    n_pairs = col("n") * F.sum(n_baseline).over(
        Window.partitionBy(*STUDENT_SUBJECT_KEY)
    )
    join_sizes = {
        "n_growth": n_pairs,
        "n_roster": col("n_at_risk") * greatest(n_pairs, lit(1)),
    }
    key_counts = key_counts.withColumns(
        {name: when(window_id == period.latest, n) for name, n in join_sizes.items()}
    )

    counts = skew_join(key_counts, students, ["student_id"], "left")
    counts = counts.groupBy("school_id", "grade_label", "subject_id", "window_id").agg(
        *sum_measures(["n", *join_sizes])
    )
    counts = skew_join(
        counts,
        schools.groupBy("school_id").agg(count("*").alias("n_schools")),
        ["school_id"],
        "left",
    )
    counts = skew_join(counts, warehouse["benchmark_windows"], ["window_id"], "left")
    is_reported = isnotnull("n_schools") & window_id.isNotNull()
    count_exprs = {
        FACT: F.sum("n"),
        "dim_subject": count_distinct(struct("subject_id")),
        "dim_window": count_distinct(struct("window_id")),
        "rpt_proficiency_trends": count_distinct(when(is_reported, struct(*TREND_KEY))),
        "rpt_student_growth": F.sum(col("n_growth") * col("n_schools")),
        "rpt_at_risk_cohorts": F.sum(col("n_roster") * col("n_schools")),
    }
    table_counts = counts.agg(
        *(zeroifnull(expr).alias(name) for name, expr in count_exprs.items())
    )
    table_counts = table_counts.unpivot([], list(count_exprs), "table_name", "n_rows")
    return table_counts.union(
        row_counts({"dim_student": students, "dim_school": schools})
    )
