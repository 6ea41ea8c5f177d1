"""Forecast the Spring score from Fall and Winter scores, with a prediction interval.

The model is a small table holding, per subject, a linear fit of the Winter-to-Spring gain and its residual
quantiles, which give the interval without assuming normal errors. The row with a null subject is the pooled
fit across all subjects. The less history a subject has, the more its fit is shrunk toward the pooled fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from chalkline import rules
from chalkline.functions.exact import clamp, percent
from chalkline.operators.combine import skew_join
from chalkline.operators.least_squares import fit_by_group, fitted_value
from chalkline.session import checkpoint

_PREDICTORS = ("fall_score", "winter_score")


def _shrink_toward_pooled(
    fits: DataFrame, column: str, prior_weight: float
) -> DataFrame:
    """Shrink each subject's array ``column`` toward the pooled estimate, weighted as ``prior_weight`` extra cases."""
    fits = checkpoint(fits)
    pooled = fits.filter("subject_id IS NULL").select(column).scalar()
    subject_weight = col("n_cases") / (col("n_cases") + prior_weight)
    shrunk = zip_with(
        column,
        "pooled",
        lambda estimate, prior: prior + subject_weight * (estimate - prior),
    )
    return fits.withColumn("pooled", pooled).withColumn(column, shrunk).drop("pooled")


def train(
    cases: DataFrame, coverage: float = 0.8, prior_weight: float = 200
) -> DataFrame:
    """Fit the model to the cases that have all three scores."""
    training_df = (
        cases.dropna(subset=[*_PREDICTORS, "spring_score"])
        .withColumn("gain", col("spring_score") - col("winter_score"))
        .withColumn("subject_id", explode(array("subject_id", lit(None))))
    )
    fits = _shrink_toward_pooled(
        fit_by_group(training_df, ["subject_id"], _PREDICTORS, "gain"),
        "coefficients",
        prior_weight,
    )
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    fits_with_intervals = (
        skew_join(training_df, fits, ["subject_id"], nulls_match=True)
        .groupBy(fits.columns)
        .agg(
            percentile_approx(col("gain") - fitted_value(_PREDICTORS), quantiles).alias(
                "error_range"
            )
        )
    )
    return _shrink_toward_pooled(fits_with_intervals, "error_range", prior_weight)


def predict(model: DataFrame, cases: DataFrame) -> DataFrame:
    """Return a forecast and prediction interval for each case that has Fall and Winter scores.

    A model trained on an empty dataset falls back to the Winter score.
    """
    fits = model.select(
        "subject_id", struct("coefficients", "error_range").alias("fit")
    )
    pooled = fits.filter("subject_id IS NULL").select("fit").scalar()
    expected = col("winter_score") + zeroifnull(fitted_value(_PREDICTORS))

    def clamp_score(score: Column) -> Column:
        return clamp(score, *rules.SCORE_RANGE)

    return (
        skew_join(cases.dropna(subset=list(_PREDICTORS)), fits, ["subject_id"], "left")
        .withColumn("fit", coalesce("fit", pooled))
        .select(*cases.columns, "fit.*")
        .select(
            "student_id",
            "subject_id",
            "winter_score",
            "spring_score",
            clamp_score(expected).alias("predicted_score"),
            clamp_score(expected + expr("least(error_range[0], 0)")).alias(
                "predicted_low"
            ),
            clamp_score(expected + expr("greatest(error_range[1], 0)")).alias(
                "predicted_high"
            ),
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute forecast RMSE, Winter-score baseline RMSE and interval coverage, on cases with a Spring score."""
    actual = col("spring_score")
    is_covered = actual.between(col("predicted_low"), col("predicted_high"))
    return forecasts.filter(actual.isNotNull()).agg(
        count("*").alias("n"),
        sqrt(avg((actual - col("predicted_score")) ** 2)).alias("rmse"),
        sqrt(avg((actual - col("winter_score")) ** 2)).alias("rmse_of_winter_score"),
        percent(count_if(is_covered), count("*")).alias("pct_in_range"),
    )
