"""The star schema: one fact table and four dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from chalkline.functions.scoring import is_at_risk, is_proficient
from chalkline.functions.text import grade_label
from chalkline.operators.buckets import Buckets, get_join_function
from chalkline.operators.combine import skew_join
from chalkline.operators.latest import latest_by_column
from chalkline.warehouse.tallies import merge_aggregates, to_partial_aggregates

FACT_COLUMNS = (
    "result_id",
    "student_id",
    "school_id",
    "subject_id",
    "window_id",
    "window_sort",
    "school_year",
    "scaled_score",
    "percentile_rank",
    "benchmark_category",
    "is_proficient",
    "is_at_risk",
)
SCHOOL_ATTRIBUTES = ("school_name", "district_id", "district_name", "school_level")
_STUDENT_ATTRIBUTES = (
    "grade_label",
    "student_name",
    "has_support_need",
    "is_ell",
    "has_iep",
    "is_frl",
)


def student_dimension(staged_students: DataFrame) -> DataFrame:
    """Return each student's latest record with a display name, grade label and support need flag."""
    updated_at = expr("coalesce(updated_at, timestamp_ntz'0001-01-01')")
    return latest_by_column(staged_students, ["student_id"], updated_at).select(
        "student_id",
        "first_name",
        "last_name",
        concat("first_name", lit(" "), "last_name").alias("student_name"),
        "grade_level",
        grade_label("grade_level").alias("grade_label"),
        "school_id",
        "gender",
        "is_ell",
        "has_iep",
        "is_frl",
        (col("is_ell") | col("has_iep") | col("is_frl")).alias("has_support_need"),
    )


def school_dimension(staged_schools: DataFrame) -> DataFrame:
    """Return every school with its district, including schools with no students."""
    return staged_schools.select("school_id", *SCHOOL_ATTRIBUTES)


def subject_dimension(staged_results: DataFrame) -> DataFrame:
    """Return the distinct subjects in the results, including those missing from the lookup table."""
    return staged_results.select("subject_id", "subject_name").distinct()


def window_dimension(staged_results: DataFrame) -> DataFrame:
    """Return the distinct testing windows in the results, including those missing from the lookup table."""
    columns = ["window_id", "window_label", "window_sort", "test_date", "school_year"]
    return staged_results.select(columns).distinct()


def _add_benchmark_flags(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {"is_proficient": is_proficient(), "is_at_risk": is_at_risk()}
    )


def result_fact(
    staged_results: DataFrame,
    students: DataFrame,
    also: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return every result with its student's school (null if unrostered) and proficiency and risk flags.

    ``students`` must have one row per student. The flags use the supplied category without recomputing it.
    ``also`` lists additional result columns to keep.
    """
    joined = get_join_function(buckets)(
        staged_results,
        students.select("student_id", "school_id"),
        ["student_id"],
        "left",
    )
    return _add_benchmark_flags(joined).select(*FACT_COLUMNS, *also)


def delivery_fact(
    deliveries: DataFrame, students: DataFrame, windows: DataFrame
) -> DataFrame:
    """Build fact rows directly from raw deliveries of any school year, keeping ``loaded_at``."""
    with_window_sort = skew_join(
        deliveries, windows.select("window_id", "window_sort"), ["window_id"], "left"
    )
    return result_fact(with_window_sort, students, also=["loaded_at"])


def join_students_to_schools(
    dim_student: DataFrame, dim_school: DataFrame
) -> DataFrame:
    """Inner join students to their school's attributes. Only students with a matching school appear in reports."""
    return skew_join(dim_student, dim_school, ["school_id"])


def _drop_null_join_keys(results: DataFrame) -> DataFrame:
    return results.dropna(subset=["student_id", "window_id"])


def _join_students_and_windows(
    results: DataFrame,
    students: DataFrame,
    windows: DataFrame,
    how: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    facts = results.drop("school_id", "window_label", "window_sort")
    labels = windows.select("window_id", "window_label", "window_sort")
    return skew_join(
        get_join_function(buckets)(facts, students, ["student_id"], how),
        labels,
        ["window_id"],
        "left",
    )


def wide_fact(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Add student, school and window attributes to results that have a window and a student at a known school.

    ``results`` may be the fact table or the year's raw results, and ``windows`` the dimension or the raw lookup.
    Schools are joined to students first, so the results are shuffled at most once and never by school.
    """
    joined = _join_students_and_windows(
        _drop_null_join_keys(results),
        join_students_to_schools(dim_student, dim_school),
        windows,
        "inner",
    )
    return _add_benchmark_flags(joined).select(
        *FACT_COLUMNS, *SCHOOL_ATTRIBUTES, *_STUDENT_ATTRIBUTES, "window_label"
    )


def result_tallies(
    results: DataFrame,
    dim_student: DataFrame,
    windows: DataFrame,
    by: Sequence[str],
    buckets: Buckets | None = None,
) -> DataFrame:
    """Aggregate all results, including those of unrostered students, by ``school_id`` and the ``by`` columns.

    The left join to students prevents Spark from broadcasting the results, whose compressed files can look smaller
    than the in-memory roster. School attributes in ``by`` are skipped here and added by ``join_known_schools``.
    """
    group_keys = [
        "school_id",
        *(name for name in by if name not in ("school_id", *SCHOOL_ATTRIBUTES)),
    ]
    return merge_aggregates(
        to_partial_aggregates(
            _join_students_and_windows(results, dim_student, windows, "left", buckets)
        ),
        group_keys,
    )


def join_known_schools(aggregates: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Inner join school attributes after aggregation to keep school names out of the large shuffles."""
    return skew_join(
        aggregates,
        dim_school.dropna(subset=["school_id"]),
        ["school_id"],
        nulls_match=True,
    )


def school_tallies(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    windows: DataFrame,
    by: Sequence[str],
    buckets: Buckets | None = None,
) -> DataFrame:
    """Aggregate the results covered by ``wide_fact`` by school and the ``by`` columns, adding school attributes."""
    return join_known_schools(
        result_tallies(
            _drop_null_join_keys(results), dim_student, windows, by, buckets
        ),
        dim_school,
    )
