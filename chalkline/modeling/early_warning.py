"""Predict Spring at-risk status with a logistic regression on Fall and Winter results.

The features are the two percentiles and their at-risk flags, which capture schools that use custom cutoffs.
These features have low cardinality, so cases are first aggregated to a count per combination. The optimiser
then iterates over fewer than 200,000 weighted rows, regardless of the number of students.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    map_from_arrays,
    try_divide,
)

from chalkline import rules
from chalkline.operators.combine import create_literal_df, union_all
from chalkline.session import checkpoint

_FEATURE_COLUMNS = (
    "fall_percentile",
    "winter_percentile",
    "fall_at_risk",
    "winter_at_risk",
)

# One pseudo-observation per class, so that a programme with no history still gets a sensible model.
_PRIOR_CASES = [(10, 10, True, True, True, 1), (50, 50, False, False, False, 1)]


def _drop_missing_percentiles(cases: DataFrame) -> DataFrame:
    return cases.dropna(subset=["fall_percentile", "winter_percentile"])


def _with_features(cases: DataFrame) -> DataFrame:
    features = []
    for season in ("fall", "winter"):
        fraction = col(f"{season}_percentile") / 100
        flag = coalesce(col(f"{season}_at_risk").cast("double"), lit(0.5))
        features += [fraction, log(fraction / (1 - fraction)), flag]
    return cases.withColumn("features", array_to_vector(array(features)))


def train(cases: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the cases whose Spring outcome is known."""
    labelled = _drop_missing_percentiles(cases).dropna(subset=["spring_at_risk"])
    counts = labelled.groupBy(*_FEATURE_COLUMNS, "spring_at_risk").count()
    counts = union_all(
        [counts, create_literal_df(cases.sparkSession, _PRIOR_CASES, counts.schema)]
    )
    training_df = _with_features(counts).withColumn(
        "label", col("spring_at_risk").cast("double")
    )
    return LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        checkpoint(training_df)
    )


def score(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    """Return the cases that have both percentiles, with a ``risk_probability`` column added."""
    scored = model.transform(_with_features(_drop_missing_percentiles(cases)))
    return scored.select(
        *cases.columns, vector_to_array(col("probability"))[1].alias("risk_probability")
    )


def quality(scored: DataFrame, cutoffs: rules.BandCuts = rules.BandCuts()) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines, on cases with a Spring outcome."""
    winter = col("winter_percentile")
    label = col("spring_at_risk")
    prediction = col("guess")
    predictors = {
        "model": col("risk_probability"),
        "lowest_winter_percentile": 1 - winter / 100,
        "winter_percentile_under_cut": (winter < cutoffs.on_watch).cast("double"),
    }
    predictions = map_from_arrays(lit(list(predictors)), array(*predictors.values()))
    n_pos, n_neg = col("n_yes"), col("n_no")
    n_neg_below = (
        F.sum(n_neg).over(Window.partitionBy("predictor").orderBy(prediction))
        - n_neg / 2
    )
    return (
        scored.filter(label.isNotNull())
        .select(label, explode(predictions).alias("predictor", "guess"))
        .groupBy("predictor", prediction)
        .agg(count_if(label).alias("n_yes"), count_if(~label).alias("n_no"))
        .withColumn("n_outranked", n_neg_below)
        .groupBy("predictor")
        .agg(
            F.sum(n_pos + n_neg).alias("n"),
            try_divide(
                try_divide(F.sum(n_pos * col("n_outranked")), F.sum(n_pos)),
                F.sum(n_neg),
            ).alias("auc"),
            (
                F.sum(n_pos * (1 - prediction) ** 2 + n_neg * prediction**2)
                / F.sum(n_pos + n_neg)
            ).alias("mean_squared_error"),
        )
    )
