"""School-level analyses. ``results`` holds the raw result records, for one school year unless noted."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    when,
)

from chalkline import rules
from chalkline.functions.exact import mean_of_tenths, percent, to_tenths
from chalkline.functions.scoring import (
    has_valid_category,
    has_valid_grade,
    is_proficient,
)
from chalkline.operators.combine import skew_join
from chalkline.operators.latest import pivot_latest
from chalkline.operators.neighbours import nearest_neighbours
from chalkline.operators.ranks import distribution, median_of, descending_rank
from chalkline.session import checkpoint
from chalkline.warehouse import current


def count_band_transitions(results: DataFrame) -> DataFrame:
    """Count students per benchmark category transition between each pair of main windows, by testing school."""

    def get_band(season: str) -> Column:
        category = col(f"{season}.benchmark_category")
        valid_category = when(has_valid_category(category), category)
        return valid_category.when(isnull(season), "Not Tested").otherwise("Other")

    transitions = [
        struct(
            col(f"{earlier}.test_school_id").alias("test_school_id"),
            lit(current.SEASONS[earlier]).alias("from_window"),
            lit(current.SEASONS[later]).alias("to_window"),
            get_band(earlier).alias("from_band"),
            get_band(later).alias("to_band"),
        )
        for earlier, later in combinations(current.SEASONS, 2)
    ]
    partition_cols = [
        "test_school_id",
        "subject_id",
        "from_window",
        "to_window",
        "from_band",
    ]
    return (
        current.pivot_by_season(
            results, list(current.SEASONS), "benchmark_category", "test_school_id"
        )
        .select("subject_id", inline(array(transitions)))
        .filter("from_band != 'Not Tested'")
        .groupBy(*partition_cols, "to_band")
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy(partition_cols))
        )
    )


def compare_consecutive_springs(
    results: DataFrame, school_years: Sequence[str]
) -> DataFrame:
    """Compute score gain, proficiency and summer change for students tested in two consecutive Springs.

    ``results`` spans the consecutive ``school_years``. Each pair is attributed to its later year and testing school.
    """
    conditions = {
        f"{season}_{i}": (col("school_year") == year)
        & (col("window_id") == current.SEASONS[season])
        for i, year in enumerate(school_years)
        for season in (("fall", "spring") if i else ("spring",))
    }
    filtered_results = current.filter_valid_results(results).filter(
        greatest(*conditions.values())
    )
    pivoted = pivot_latest(
        filtered_results.withColumns(
            {"score": to_tenths("scaled_score"), "is_proficient": is_proficient()}
        ),
        ["student_id", "subject_id"],
        current.get_recency_columns(results),
        ["score", "is_proficient", "test_school_id"],
        conditions,
    )
    year_pairs = [
        struct(
            lit(school_years[later]).alias("school_year"),
            col(f"spring_{earlier}").alias("before"),
            col(f"fall_{later}").alias("fall"),
            col(f"spring_{later}").alias("after"),
        )
        for earlier, later in pairwise(range(len(school_years)))
    ]
    n_matched = count("*")
    n_with_fall = count("fall")
    return (
        pivoted.select("subject_id", inline(array(year_pairs)))
        .dropna(subset=["before", "after"])
        .groupBy(
            "school_year",
            col("after.test_school_id").alias("test_school_id"),
            "subject_id",
        )
        .agg(
            n_matched.alias("n_matched"),
            mean_of_tenths(expr("sum(after.score - before.score)"), n_matched).alias(
                "avg_gain"
            ),
            percent(count_if("before.is_proficient"), n_matched).alias(
                "pct_proficient_before"
            ),
            percent(count_if("after.is_proficient"), n_matched).alias(
                "pct_proficient_after"
            ),
            n_with_fall.alias("n_with_fall"),
            mean_of_tenths(expr("sum(fall.score - before.score)"), n_with_fall).alias(
                "avg_summer_change"
            ),
        )
    )


def _with_subject_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    value_distribution = distribution(df, ["subject_id"], value_col, bucket_width=0.01)
    medians = value_distribution.groupBy("subject_id").agg(
        median_of(value_col).alias(output_col)
    )
    return skew_join(df, medians, ["subject_id"])


def detect_growth_anomalies(
    results: DataFrame, min_sample_size: int = 10, n_deviations: float = 5
) -> DataFrame:
    """Compute each testing school's mean growth and flag outliers within each subject.

    Distance from the median is measured in median absolute deviations (MAD). Unlike the mean and standard
    deviation, these statistics are robust to the outliers being detected.
    """
    n = count("*")
    school_growth = (
        current.standing_growth(results, "test_school_id")
        .groupBy(col("spring.test_school_id").alias("test_school_id"), "subject_id")
        .agg(
            n.alias("n"), mean_of_tenths(F.sum("growth_tenths"), n).alias("avg_growth")
        )
        .filter(isnotnull("test_school_id") & (col("n") >= min_sample_size))
    )
    deviation = col("avg_growth") - col("subject_median")
    threshold = n_deviations * col("subject_mad")
    with_median = _with_subject_median(
        checkpoint(school_growth), "avg_growth", "subject_median"
    )
    with_mad = _with_subject_median(
        checkpoint(with_median.withColumn("away", F.abs(deviation))),
        "away",
        "subject_mad",
    )
    anomaly = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("none")
    )
    return with_mad.drop("away").withColumn("anomaly", anomaly)


def rank_schools(
    results: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    min_results: int = rules.MIN_GROUP_SIZE,
) -> DataFrame:
    """Rank schools by Spring proficiency in each subject, overall and within their district."""
    pivoted = current.pivot_by_season(
        results, ["fall", "spring"], "scaled_score", "benchmark_category"
    )

    def pct_proficient(season: str) -> Column:
        return percent(
            count_if(is_proficient(f"{season}.benchmark_category")),
            count(f"{season}.scaled_score"),
        )

    # The exact median keeps a count per distinct score, so its aggregation state is bounded regardless of school size.
    school_metrics = checkpoint(
        skew_join(
            pivoted, current.get_roster_with_district(students, schools), ["student_id"]
        )
        .groupBy("school_id", "subject_id", "district_id")
        .agg(
            count("spring.scaled_score").alias("n_spring"),
            pct_proficient("spring").alias("pct_proficient"),
            pct_proficient("fall").alias("pct_proficient_fall"),
            (median(to_tenths("spring.scaled_score")) / 10).alias("median_score"),
        )
        .filter(col("n_spring") >= min_results)
    )
    ranked = school_metrics
    for name, group_cols in {
        "overall_rank": ["subject_id"],
        "district_rank": ["subject_id", "district_id"],
    }.items():
        join_keys = [*group_cols, "pct_proficient"]
        ranks = distribution(
            school_metrics, group_cols, "pct_proficient", bucket_width=0.01
        )
        ranked = skew_join(
            ranked,
            ranks.select(*join_keys, descending_rank().alias(name)),
            join_keys,
            nulls_match=True,
        )
    return ranked


def find_peer_schools(
    students: DataFrame, schools: DataFrame, k: int = 5, min_students: int = 20
) -> DataFrame:
    """Find each school's ``k`` nearest neighbours by mean grade and the share of students with each support need."""
    roster = current.get_roster_with_district(
        students, schools, "grade_level", *rules.SUPPORT_FLAGS
    )
    n = count("*")
    school_features = (
        roster.filter(has_valid_grade())
        .groupBy("school_id")
        .agg(
            n.alias("n"),
            (F.sum("grade_level") / n / rules.GRADE_RANGE[1]).alias("grade"),
            *(
                (count_if(flag) / n).alias(name)
                for name, flag in rules.SUBGROUP_FLAGS.items()
            ),
        )
        .filter(col("n") >= min_students)
    )
    neighbours = nearest_neighbours(
        school_features, "school_id", ["grade", *rules.SUBGROUP_FLAGS], k
    )
    return neighbours.withColumnsRenamed(
        {"place": "peer_rank", "neighbour": "peer_school_id"}
    )
