"""Validate each model against a NumPy reference solution or a holdout year."""

import numpy as np
import pandas as pd
import pytest

from chalkline import rules
from chalkline.modeling import forecast, queries, trajectories
from chalkline.sources.store import Store
from chalkline.warehouse.sql import PROFICIENT, WAREHOUSE
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query_duckdb,
    frame,
    collect_sorted_rows,
    write_tables,
)


def fetch(data_dir, statement):
    return query_duckdb(data_dir, WAREHOUSE + statement).df()


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_risk_model_beats_winter_percentile_baseline_on_holdout_year(
    spark, medium_dir, tmp_path
):
    predictions = queries.spring_risk_model(
        spark, medium_dir, target=str(tmp_path)
    ).toPandas()
    baseline = fetch(
        medium_dir,
        """SELECT student_id, subject_id, max(percentile_rank) FILTER (window_id = 'W2') AS percentile FROM standing
        WHERE window_id IN ('W1', 'W2') AND percentile_rank BETWEEN 1 AND 99 GROUP BY ALL HAVING count(*) = 2""",
    )
    assert len(predictions) == len(baseline) == len(predictions.merge(baseline))
    labeled = predictions.merge(baseline).dropna()
    labels = labeled.actual_at_risk.astype(bool)
    auc = area_under_curve(labeled.risk_probability, labels)
    brier_score = ((labeled.risk_probability - labels) ** 2).mean()
    assert auc > area_under_curve(-labeled.percentile, labels)
    assert brier_score < ((labeled.percentile < 25) != labels).mean()
    metrics_df = (
        Store(spark, str(tmp_path))
        .read("risk_model_quality")
        .where("predictor = 'model'")
    )
    assert_same_rows(metrics_df.collect(), [("model", len(labeled), auc, brier_score)])


def test_forecast_beats_winter_baseline_with_80_percent_interval_coverage(
    spark, medium_dir, tmp_path
):
    predictions = queries.spring_score_forecast(
        spark, medium_dir, target=str(tmp_path)
    ).toPandas()
    assert predictions.eval(
        "0 <= predicted_low <= predicted_score <= predicted_high <= 1500"
    ).all()
    assert predictions.spring_score.isna().any()
    labeled = predictions.dropna()
    rmse_values = [
        labeled.eval(f"(spring_score - {predictor}_score) ** 2").mean() ** 0.5
        for predictor in ("predicted", "winter")
    ]
    coverage = (
        100
        * labeled.spring_score.between(
            labeled.predicted_low, labeled.predicted_high
        ).mean()
    )
    assert rmse_values[0] < rmse_values[1]
    assert 76 < coverage < 84
    metrics_df = Store(spark, str(tmp_path)).read("forecast_quality")
    assert_same_rows(metrics_df.collect(), [(len(labeled), *rmse_values, coverage)])


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.spring_risk_model, "actual_at_risk"),
        (queries.spring_score_forecast, "spring_score"),
    ],
)
def test_spring_predictions_have_no_target_leakage(
    spark, odd_dir, tmp_path, query, outcome
):
    tables = generate_edge_case_tables()
    tables["assessment_results"] = [
        row
        for row in tables["assessment_results"]
        if (row["school_year"], row["window_id"]) != ("2024-2025", "W3")
    ]
    before_spring_df = (
        query(spark, write_tables(tmp_path, **tables)).drop(outcome).dropna()
    )
    assert_same_rows(
        query(spark, odd_dir).drop(outcome).collect(), before_spring_df.collect()
    )


def test_value_added_matches_ordinary_least_squares(spark, data_dir):
    observations = fetch(
        data_dir,
        """SELECT subject_id, school_id, spring_score, 1, fall_score, grade_level, COLUMNS('_flag$') IS TRUE
        FROM standing_growth JOIN roster USING (student_id) JOIN schools USING (school_id)
        WHERE grade_level BETWEEN 0 AND 8 QUALIFY count(*) OVER (PARTITION BY subject_id) >= 30""",
    )
    expected = []
    for subject_id, subject_rows in observations.groupby("subject_id"):
        design_matrix = subject_rows.iloc[:, 3:].to_numpy(float)
        subject_rows = subject_rows.assign(
            fitted=design_matrix
            @ np.linalg.lstsq(design_matrix, subject_rows.spring_score)[0]
        )
        for school_id, school_rows in subject_rows.groupby("school_id"):
            expected.append(
                (
                    school_id,
                    subject_id,
                    len(school_rows),
                    school_rows.spring_score.mean(),
                    school_rows.fitted.mean(),
                )
            )
    assert_same_rows(queries.school_value_added(spark, data_dir).collect(), expected)


def test_school_effects_match_ridge_solution(spark, data_dir):
    valid_results = fetch(
        data_dir,
        """FROM standing_all_years SEMI JOIN students USING (student_id) SEMI JOIN schools ON school_id = test_school_id
        WHERE percentile_rank BETWEEN 1 AND 99""",
    )
    (student_idx, _), (school_idx, school_ids) = pd.factorize(
        valid_results.student_id
    ), pd.factorize(valid_results.test_school_id)
    mean = valid_results.percentile_rank.mean()
    centered = valid_results.percentile_rank.to_numpy() - mean
    school_effects = np.zeros(len(school_ids))
    for _ in range(500):
        student_effects = np.bincount(
            student_idx, centered - school_effects[school_idx]
        ) / (np.bincount(student_idx) + 2)
        school_effects = np.bincount(
            school_idx, centered - student_effects[student_idx]
        ) / (np.bincount(school_idx) + 10)

    effects_df = queries.school_effects(spark, data_dir)
    adjusted = dict(
        collect_sorted_rows(effects_df, "test_school_id", "adjusted_percentile")
    )
    assert adjusted == pytest.approx(
        dict(zip(school_ids, mean + school_effects, strict=True)), rel=5e-4
    )
    raw_stats = valid_results.groupby("test_school_id").agg(
        {"result_id": "size", "student_id": "nunique", "percentile_rank": "mean"}
    )
    assert_same_rows(
        effects_df.drop("adjusted_percentile").collect(), raw_stats.itertuples()
    )


def test_raking_matches_student_level_reweighting(spark, data_dir):
    attributes = ["grade_level", *rules.SUPPORT_FLAGS]
    roster = fetch(
        data_dir,
        f"""SELECT student_id, district_id, coalesce(COLUMNS({attributes})::VARCHAR, 'unknown')
        FROM roster JOIN schools USING (school_id)""",
    )
    spring_results = fetch(
        data_dir,
        f"""SELECT student_id, subject_id, if({PROFICIENT}, 100, 0) AS pct
        FROM standing WHERE window_id = 'W3' AND subject_id IN ('RDG', 'MTH')""",
    )
    expected = []
    for (district_id, subject_id), tested in roster.merge(spring_results).groupby(
        ["district_id", "subject_id"]
    ):
        population = roster[roster.district_id == district_id]
        weights = pd.Series(1.0, tested.index)
        for column in attributes * 10:
            weights *= tested[column].map(
                population[column].value_counts()
            ) / weights.groupby(tested[column]).transform("sum")
        raked_pct = np.average(tested.pct, weights=weights)
        expected.append(
            (
                district_id,
                subject_id,
                len(population),
                len(tested),
                tested.pct.mean(),
                raked_pct,
            )
        )
    assert_same_rows(queries.raked_proficiency(spark, data_dir).collect(), expected)


def test_trajectory_clusters_are_a_converged_kmeans_solution(spark, medium_dir):
    assignments = queries.trajectory_clusters(spark, medium_dir).toPandas()
    expected_sql = """SELECT student_id, subject_id, (exact_score - fall_score::DECIMAL(18, 1))::DOUBLE,
        (spring_score::DECIMAL(18, 1) - exact_score)::DOUBLE
        FROM standing_growth JOIN standing USING (student_id, subject_id) WHERE window_id = 'W2'"""
    assert_same_rows(
        assignments.iloc[:, :4].to_numpy(),
        query_duckdb(medium_dir, WAREHOUSE + expected_sql).fetchall(),
    )

    gains = assignments[["first_gain", "second_gain"]]
    centroids = (
        assignments.groupby("cluster_no")[["centre_first", "centre_second"]]
        .first()
        .to_numpy()
    )
    squared_distances = ((gains.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and centroids.tolist() == sorted(centroids.tolist())
    assert (squared_distances.argmin(axis=1) + 1 == assignments.cluster_no).all()
    assert (
        np.linalg.norm(
            gains.groupby(assignments.cluster_no).mean() - centroids, axis=1
        ).max()
        < 1
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.65 * ((gains - gains.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_distinct_points_than_clusters(spark):
    gains_df = frame(
        spark,
        [(5.0, 1.0), (5.0, 1.0), (-2.0, 0.0)],
        "first_gain double, second_gain double",
    )
    assignments_df = trajectories.assign(gains_df, trajectories.find_centres(gains_df))
    assert collect_sorted_rows(assignments_df, "cluster_no", "centre_first") == [
        (1, -2.0),
        (2, 5.0),
        (2, 5.0),
    ]


def test_shrinkage_to_pooled_forecast_decreases_smoothly_with_sample_size(spark):
    sample_sizes = {"common": 20_000, "a": 5, "b": 499, "c": 500, "d": 5000}
    training_data = [
        (
            str(i),
            subject_id,
            300.0 + i % 7,
            400.0 + i % 11,
            400.0 + i % 11 + (0 if subject_id == "common" else 100),
        )
        for subject_id, size in sample_sizes.items()
        for i in range(size)
    ]
    score_schema = "fall_score double, winter_score double, spring_score double"
    training_data = frame(
        spark, training_data, f"student_id string, subject_id string, {score_schema}"
    )
    predictions_df = forecast.predict(
        forecast.train(training_data), training_data.where("student_id = '0'")
    )
    predicted = dict(
        collect_sorted_rows(predictions_df, "subject_id", "predicted_score")
    )
    assert (
        predicted["a"] < 430
        and 0 < predicted["c"] - predicted["b"] < 0.1
        and predicted["d"] > 495
    )
