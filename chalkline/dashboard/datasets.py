"""Dashboard metrics and tables.

Most functions take school-level ``aggregates`` at a grain at least as fine as their own grouping key. Aggregating by
``AGGREGATION_KEY`` serves all of them with one pass over the results. Districts and schools are grouped by display name.

``growth`` holds the growth aggregates, and ``half_even`` rounds half to even instead of half away from zero.
``latest_window`` is the testing window reported as Spring.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from chalkline import rules
from chalkline.functions.exact import rounded_mean_of_tenths, rounded_percent, to_tenths
from chalkline.operators.combine import skew_join, union_all
from chalkline.operators.ranks import top_k_per_group
from chalkline.warehouse.reports import TREND_CELL_COLUMNS
from chalkline.warehouse.summaries import (
    GROWTH_MEASURES,
    GROWTH_THRESHOLD_COLUMNS,
    roster_order,
)
from chalkline.warehouse.tallies import (
    merge_aggregates,
    sum_measures,
    to_partial_aggregates,
)

AGGREGATION_KEY = (*TREND_CELL_COLUMNS, "window_id", "benchmark_category")

FILTER_COLUMNS = ("district_name", "subject_id")
TREND_KEY = (*FILTER_COLUMNS, "window_label", "window_sort")
MIX_KEY = (*TREND_KEY, "benchmark_category")
DRILL_KEY = ("district_name", "school_name", "grade_label", "subject_id")
GROWTH_FLAG_KEY = (*FILTER_COLUMNS, "growth_flag")

_HEADLINE_MEASURES = ("n", "n_proficient", "n_at_risk", *GROWTH_MEASURES)


def header(
    counts: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    school_year: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the school year and the counts of students, schools, distinct district names and results.

    The result count is the sum of ``n`` in ``counts``. Returns one row overall, or one per ``group_cols`` group.
    """
    partial_counts = union_all(
        [
            dim_student.groupBy(*group_cols).agg(
                count("student_id").alias("n_students")
            ),
            dim_school.groupBy(*group_cols).agg(
                count("*").alias("n_schools"),
                count_distinct("district_name").alias("n_districts"),
            ),
            counts.groupBy(*group_cols).agg(F.sum("n").alias("n_assessments")),
        ]
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in partial_counts.columns
        if name not in group_cols
    )
    return partial_counts.groupBy(*group_cols).agg(
        lit(school_year).alias("school_year"), *totals
    )


def get_subject_names(subjects: DataFrame) -> DataFrame:
    """Return the display name for each subject id, tested or not. Duplicates resolve to the lexicographic maximum."""
    grouped = subjects.dropna(subset=["subject_id"]).groupBy("subject_id")
    return grouped.agg(F.max("subject_name").alias("subject_name"))


def _filter_latest_window(df: DataFrame, latest_window: str) -> DataFrame:
    return df.filter(col("window_id") == latest_window)


def _headline_metrics(half_even: bool) -> list[Column]:
    return [
        rounded_percent("n_proficient", "n", half_even).alias("pct_proficient_spring"),
        rounded_percent("n_at_risk", "n", half_even).alias("pct_at_risk_spring"),
        rounded_mean_of_tenths("change_tenths", "n_changes", half_even=half_even).alias(
            "avg_growth"
        ),
        rounded_percent(
            GROWTH_THRESHOLD_COLUMNS[rules.STRONG_GROWTH], "n_pairs", half_even
        ).alias("pct_strong_growth"),
    ]


def headline(
    aggregates: DataFrame,
    growth: DataFrame,
    half_even: bool = False,
    latest_window: str = rules.SPRING,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the Spring proficiency, Spring risk, mean growth and strong growth KPIs, overall or by ``group_cols``."""
    combined = union_all(
        [
            merge_aggregates(
                _filter_latest_window(aggregates, latest_window), group_cols
            ),
            growth,
        ]
    )
    return (
        combined.groupBy(*group_cols)
        .agg(*sum_measures(_HEADLINE_MEASURES))
        .select(*group_cols, *_headline_metrics(half_even))
    )


def headline_by_filter(
    results: DataFrame,
    dim_student: DataFrame,
    dim_school: DataFrame,
    growth: DataFrame,
    half_even: bool = False,
    latest_window: str = rules.SPRING,
) -> DataFrame:
    """Compute the headline KPIs for each combination of district and subject filters, where null means "all".

    A result with a null district or subject can't be selected by that filter and counts only under "all".
    """
    spring_results = skew_join(
        _filter_latest_window(results, latest_window).drop("school_id"),
        dim_student,
        ["student_id"],
        "left",
    )
    school_aggregates = merge_aggregates(
        to_partial_aggregates(spring_results), ["school_id", "subject_id"]
    )
    combined = union_all(
        [skew_join(school_aggregates, dim_school, ["school_id"], "left"), growth]
    )
    is_valid_district, is_valid_subject = (
        isnotnull(name) | (grouping(name) == 1) for name in FILTER_COLUMNS
    )
    return (
        combined.cube(*FILTER_COLUMNS)
        .agg(
            *sum_measures(_HEADLINE_MEASURES),
            (is_valid_district & is_valid_subject).alias("is_setting"),
        )
        .filter("is_setting AND n > 0")
        .select(
            *FILTER_COLUMNS, col("n").alias("n_spring"), *_headline_metrics(half_even)
        )
    )


def at_risk_by_filter(roster: DataFrame, k: int = rules.TOP_AT_RISK) -> DataFrame:
    """Return the top ``k`` roster rows for each combination of district and subject filters, where null means "all"."""
    filter_combinations = [
        struct(district.alias("filter_district"), subject.alias("filter_subject"))
        for district, subject in product(
            *((col(name), lit(None).cast("string")) for name in FILTER_COLUMNS)
        )
    ]
    exploded = roster.select(inline(array_distinct(array(filter_combinations))), "*")
    ranked = top_k_per_group(
        exploded, k, ["filter_district", "filter_subject"], *roster_order()
    )
    return ranked.select(
        "filter_district",
        "filter_subject",
        col("place").alias("list_rank"),
        *roster.columns,
    )


def apply_filters(
    df: DataFrame, district_name: str | None = None, subject_id: str | None = None
) -> DataFrame:
    """Filter a dataset or report by district and subject, skipping filters that are ``None``."""
    for name, value in zip(FILTER_COLUMNS, (district_name, subject_id), strict=True):
        if value is None:
            continue
        if name not in df.columns:
            raise ValueError(f"There is no {name} to filter by among {df.columns}")
        df = df.filter(col(name) == value)
    return df


def trends(proficiency_report: DataFrame, half_even: bool = False) -> DataFrame:
    """Compute district trends as the unweighted mean of the report's rows, so each class has equal weight."""
    means = [
        rounded_mean_of_tenths(
            F.sum(to_tenths(name)), count(name), half_even=half_even
        ).alias(name)
        for name in ("pct_proficient", "avg_scaled_score", "pct_at_risk")
    ]
    return proficiency_report.groupBy(*TREND_KEY).agg(*means)


def compute_weighted_trends(
    aggregates: DataFrame, half_even: bool = False
) -> DataFrame:
    """Compute district trends with each result weighted equally."""
    return merge_aggregates(aggregates, TREND_KEY).select(
        *TREND_KEY,
        col("n").alias("n_assessments"),
        rounded_percent("n_proficient", "n", half_even).alias("pct_proficient"),
        rounded_mean_of_tenths("score_tenths", "n_scores", half_even=half_even).alias(
            "avg_scaled_score"
        ),
        rounded_percent("n_at_risk", "n", half_even).alias("pct_at_risk"),
    )


def benchmark_mix(aggregates: DataFrame) -> DataFrame:
    """Count results per source benchmark category, by district and subject, for the three main windows."""
    return merge_aggregates(
        aggregates.filter(col("window_id").isin(*rules.MAIN_WINDOWS)), MIX_KEY
    ).select(*MIX_KEY, "n")


def compute_mix_shares(mix: DataFrame) -> DataFrame:
    """Add each category's ``share`` of its district, subject and window. Each partition has one row per category."""
    return mix.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*TREND_KEY))
    )


def _drill_metrics(half_even: bool) -> list[Column]:
    return [
        col("n"),
        rounded_percent("n_proficient", "n", half_even).alias("pct_proficient"),
        rounded_percent("n_at_risk", "n", half_even).alias("pct_at_risk"),
        rounded_mean_of_tenths(
            "score_tenths", "n_scores", places=0, half_even=half_even
        ).alias("avg_scaled"),
    ]


def drill(
    aggregates: DataFrame, half_even: bool = False, latest_window: str = rules.SPRING
) -> DataFrame:
    """Compute Spring metrics by district, school, grade and subject."""
    return merge_aggregates(
        _filter_latest_window(aggregates, latest_window), DRILL_KEY
    ).select(*DRILL_KEY, *_drill_metrics(half_even))


def aggregate_drill_levels(
    aggregates: DataFrame, half_even: bool = False, latest_window: str = rules.SPRING
) -> DataFrame:
    """Roll up Spring metrics per subject to each ``drill_level``: district, school and grade."""
    district, school, grade, subject = DRILL_KEY
    grouping_sets = [
        [district, subject],
        [district, school, subject],
        [district, school, grade, subject],
    ]
    level = (
        when(grouping(school) == 1, "district")
        .when(grouping(grade) == 1, "school")
        .otherwise("grade")
    )
    return (
        merge_aggregates(_filter_latest_window(aggregates, latest_window), DRILL_KEY)
        .groupingSets(grouping_sets, *DRILL_KEY)
        .agg(level.alias("drill_level"), *sum_measures())
        .select("drill_level", *DRILL_KEY, *_drill_metrics(half_even))
    )


def growth_flags(growth: DataFrame) -> DataFrame:
    """Count growth records per flag, by district and subject."""
    map_args, prev_cumulative_count = [], lit(0)
    for flag, measure in (
        GROWTH_THRESHOLD_COLUMNS | {rules.DECLINING: "n_pairs"}
    ).items():
        map_args += [lit(flag), col(measure) - prev_cumulative_count]
        prev_cumulative_count = col(measure)
    flag_counts = explode(create_map(map_args)).alias("growth_flag", "n")
    return growth.select(*FILTER_COLUMNS, flag_counts).filter("n > 0")
