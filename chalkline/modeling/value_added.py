"""Compare each school's Spring scores with those expected from Fall scores, grades and support flags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from chalkline import rules
from chalkline.functions.scoring import has_valid_grade, is_true
from chalkline.operators.combine import skew_join
from chalkline.operators.least_squares import fit_by_group, fitted_value
from chalkline.warehouse.current import get_roster_with_district, standing_growth

PREDICTORS = ("fall_score", "grade_level", *rules.SUPPORT_FLAGS)


def cases(results: DataFrame, students: DataFrame, schools: DataFrame) -> DataFrame:
    """Return one row per student and subject with Fall and Spring scores, a valid grade and a known school."""
    roster = get_roster_with_district(
        students, schools, "grade_level", *rules.SUPPORT_FLAGS
    )
    return skew_join(
        standing_growth(results), roster.filter(has_valid_grade()), ["student_id"]
    ).select(
        "school_id",
        "subject_id",
        col("spring.scaled_score").alias("spring_score"),
        col("fall.scaled_score").alias("fall_score"),
        "grade_level",
        *(is_true(flag).cast("int").alias(flag) for flag in rules.SUPPORT_FLAGS),
    )


def fit(cases: DataFrame, min_cases: int = 30) -> DataFrame:
    """Fit least-squares ``coefficients``, labelled by ``terms``, for each subject with at least ``min_cases`` cases."""
    fits = fit_by_group(cases, ["subject_id"], PREDICTORS, "spring_score")
    return fits.filter(col("n_cases") >= min_cases).withColumn(
        "terms", lit(["constant", *PREDICTORS])
    )


def school_expectations(cases: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the mean actual and expected Spring score per school and subject; the difference is the value added.

    The model is linear, so a school's mean prediction equals the prediction at its mean predictor values.
    """
    school_means = cases.groupBy("school_id", "subject_id").agg(
        count("*").alias("n"),
        avg("spring_score").alias("avg_spring"),
        *(avg(name).alias(name) for name in PREDICTORS),
    )
    return skew_join(school_means, fits, ["subject_id"]).select(
        "school_id",
        "subject_id",
        "n",
        "avg_spring",
        fitted_value(PREDICTORS).alias("avg_expected"),
    )
