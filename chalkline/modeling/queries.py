"""Entry points that fit and apply the models to a directory of raw Parquet tables.

Fitted models and their current-year quality metrics are stored in ``target``, which defaults to a new
directory under the session's shared scratch directory.
"""

import logging
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.modeling import (
    early_warning,
    forecast,
    raking,
    trajectories,
    value_added,
)
from chalkline.modeling.cases import build_yearly_cases
from chalkline.modeling.school_effects import adjusted_percentiles
from chalkline.rules import SCHOOL_YEAR, years_up_to
from chalkline.session import new_scratch_path, scratch_table
from chalkline.sources.store import Store
from chalkline.sources.tables import read_tables
from chalkline.warehouse.current import read_all_years, read_year, read_year_with_roster

_log = logging.getLogger(__name__)


def _load_past_and_current_cases(
    spark: SparkSession, data_dir: str, school_year: str, n_past_years: int
) -> tuple[DataFrame, DataFrame]:
    year = col("school_year")
    results = read_all_years(spark, data_dir).filter(
        year.isin(years_up_to(school_year, n_past_years + 1))
    )
    cases = scratch_table(build_yearly_cases(results), "cases")
    return cases.filter(year != school_year), cases.filter(year == school_year)


def _publish_quality_metrics(store: Store, name: str, metrics: DataFrame) -> None:
    for row in store.replace(name, metrics).collect():
        _log.info("%s: %s", name, row.asDict())


def spring_risk_model(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    n_past_years: int = 2,
    target: str | None = None,
) -> DataFrame:
    """Train on past years and predict, as of Winter, each student's probability of being at risk in Spring."""
    past, current = _load_past_and_current_cases(
        spark, data_dir, school_year, n_past_years
    )
    store = Store(spark, target or new_scratch_path(spark, "early-warning"))
    path = f"{store.root}/risk_model/{uuid.uuid4().hex}"
    early_warning.train(past).save(path)
    store.publish({}, risk_model=path)
    scored = early_warning.score(LogisticRegressionModel.load(path), current)
    _publish_quality_metrics(store, "risk_model_quality", early_warning.quality(scored))
    return scored.selectExpr(
        "student_id",
        "subject_id",
        "risk_probability",
        "spring_at_risk AS actual_at_risk",
    )


def spring_score_forecast(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    n_past_years: int = 2,
    target: str | None = None,
) -> DataFrame:
    """Forecast Spring scores with an 80% prediction interval, including for students who miss the Spring test."""
    past, current = _load_past_and_current_cases(
        spark, data_dir, school_year, n_past_years
    )
    store = Store(spark, target or new_scratch_path(spark, "forecast"))
    forecasts = forecast.predict(
        store.replace("forecast_model", forecast.train(past)), current
    )
    _publish_quality_metrics(store, "forecast_quality", forecast.quality(forecasts))
    return forecasts


def school_value_added(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Compare each school's mean Spring score with that expected from Fall scores, grades and support flags."""
    cases = scratch_table(
        value_added.cases(*read_year_with_roster(spark, data_dir, school_year)), "cases"
    )
    store = Store(spark, target or new_scratch_path(spark, "value-added"))
    return value_added.school_expectations(
        cases, store.replace("value_added_fits", value_added.fit(cases))
    )


def school_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's mean percentile over all years, both raw and adjusted for student effects."""
    students, schools = read_tables(spark, data_dir, "students", "schools")
    return adjusted_percentiles(read_all_years(spark, data_dir), students, schools)


def raked_proficiency(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return district Spring proficiency, corrected for untested students by reweighting the tested ones."""
    return raking.raked_proficiency(
        *read_year_with_roster(spark, data_dir, school_year)
    )


def trajectory_clusters(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Assign each student and subject to one of four Fall-Winter-Spring growth clusters."""
    gains = scratch_table(
        trajectories.gains(read_year(spark, data_dir, school_year)), "gains"
    )
    return trajectories.assign(gains, trajectories.find_centres(gains))
