"""Recompute percentiles and benchmark categories to cross-check the vendor's values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint, when

from chalkline import rules
from chalkline.functions.exact import clamp, to_tenths
from chalkline.functions.scoring import categorize_percentile
from chalkline.operators.combine import skew_join


def compare_categories(
    results: DataFrame, cuts: rules.BandCuts = rules.BandCuts()
) -> DataFrame:
    """Compare each result's supplied category with the one computed from its percentile using ``cuts``."""
    return results.select(
        "result_id",
        "percentile_rank",
        col("benchmark_category").alias("supplied_category"),
        categorize_percentile("percentile_rank", cuts).alias("computed_category"),
    ).withColumn("agrees", col("supplied_category") == col("computed_category"))


def score_against_norm(
    results: DataFrame,
    students: DataFrame,
    subjects: DataFrame,
    norm: rules.Norm = rules.Norm(),
) -> DataFrame:
    """Compute each result's expected score, z-score and norm percentile for its grade and subject.

    ``students`` must have one row per student. All three values are null when the grade is missing.
    """
    joined = skew_join(
        results, students.select("student_id", "grade_level"), ["student_id"], "left"
    )
    joined = skew_join(joined, subjects, ["subject_id"], "left")
    is_reading = col("subject_name") == norm.reading_name
    expected = (
        norm.kindergarten_score
        + norm.gain_per_grade * col("grade_level").cast("double")
        + when(is_reading, norm.reading_offset).otherwise(norm.other_offset)
    )
    score = clamp(col("scaled_score"), norm.lowest_score, norm.highest_score)
    diff_tenths = to_tenths(score) - expected * 10
    stddev_tenths = norm.standard_deviation * 10
    # A single division of whole numbers keeps .5 ties exact, so rint correctly rounds half to even.
    percentile = rint(
        (50 * stddev_tenths + norm.percentiles_per_deviation * diff_tenths)
        / stddev_tenths
    )
    return joined.select(
        "result_id",
        "student_id",
        "subject_id",
        "grade_level",
        "scaled_score",
        expected.alias("expected_score"),
        ((score - expected) / norm.standard_deviation).alias("z_score"),
        clamp(percentile, *rules.PERCENTILE_RANGE).cast("int").alias("norm_percentile"),
    )
