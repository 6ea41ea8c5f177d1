"""Point-in-time attribution of results and missed tests to the school where the student was enrolled.

``enrollments`` is the output of ``timeline.enrolled_at_windows``, and ``results`` covers a single school year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.operators.combine import skew_join
from chalkline.warehouse.current import filter_valid_results, get_latest_results
from chalkline.warehouse.tallies import (
    merge_aggregates,
    to_partial_aggregates,
    unrounded_metrics,
)

_STUDENT_WINDOW_KEY = ("student_id", "window_id")


def compute_proficiency_as_of_window(
    results: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Compute proficiency by subject, window, and the student's school and grade as of the window date."""
    latest_results = get_latest_results(results, "scaled_score", "benchmark_category")
    group_cols = ["school_id", "grade_level", "subject_id", "window_id"]
    return merge_aggregates(
        to_partial_aggregates(
            skew_join(latest_results, enrollments, _STUDENT_WINDOW_KEY)
        ),
        group_cols,
    ).select(*group_cols, *unrounded_metrics())


def compute_participation(
    results: DataFrame,
    enrollments: DataFrame,
    subjects: Sequence[str] = rules.CORE_SUBJECTS,
) -> DataFrame:
    """Count enrolled students with a valid score per school, subject and window, regardless of where they tested."""
    subject_col = col("subject_id")
    tested_flags = array(
        [bool_or(subject_col == subject_id) for subject_id in subjects]
    ).alias("sat")
    tested = (
        filter_valid_results(results)
        .filter(subject_col.isin(*subjects))
        .groupBy(*_STUDENT_WINDOW_KEY)
        .agg(tested_flags)
    )
    n_tested = array([count_if(col("sat")[i]) for i in range(len(subjects))])
    subject_counts = explode(map_from_arrays(lit(list(subjects)), "counts")).alias(
        "subject_id", "n_tested"
    )
    return (
        enrollments.join(tested, list(_STUDENT_WINDOW_KEY), "left")
        .groupBy("school_id", "window_id")
        .agg(count("*").alias("n_expected"), n_tested.alias("counts"))
        .select("*", subject_counts)
        .select(
            "school_id",
            "subject_id",
            "window_id",
            "n_expected",
            "n_tested",
            (col("n_expected") - col("n_tested")).alias("n_missing"),
            percent("n_tested", "n_expected").alias("pct_tested"),
        )
    )
