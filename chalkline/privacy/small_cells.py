"""Small-cell suppression for the report by school and grade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    grouping,
    row_number,
    when,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.functions.scoring import is_proficient


def build_grade_report(
    results: DataFrame, min_size: int = rules.MIN_GROUP_SIZE
) -> DataFrame:
    """Compute counts and percent proficient by school, subject and grade, with totals, and suppress small cells.

    Subtracting the published grades from the total reveals the sum of the suppressed ones. If that sum is still
    below ``min_size``, the smallest remaining grade is also suppressed and marked ``complement``.
    """
    report_key = ["school_id", "subject_id"]
    cells = (
        results.groupingSets(
            [[*report_key, "grade_level"], report_key], *report_key, "grade_level"
        )
        .agg(
            (grouping("grade_level") == 1).alias("is_total"),
            count("*").alias("n"),
            count_if(is_proficient()).alias("n_proficient"),
        )
        .withColumn("is_small", col("n") < min_size)
    )
    report_window = Window.partitionBy(*report_key, "is_total")
    small_cell_total = F.sum(when(col("is_small"), col("n"))).over(report_window)
    size_rank = row_number().over(
        report_window.orderBy("is_small", "n", asc_nulls_last("grade_level"))
    )
    suppression = (
        when(col("is_small"), "small")
        .when((small_cell_total < min_size) & (size_rank == 1), "complement")
        .otherwise("none")
    )
    is_publishable = col("suppression") == "none"
    return cells.withColumn("suppression", suppression).select(
        *report_key,
        "is_total",
        "grade_level",
        "suppression",
        when(is_publishable, col("n")).alias("n"),
        when(is_publishable, percent("n_proficient", "n")).alias("pct_proficient"),
    )
