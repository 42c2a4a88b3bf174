"""Test the models on holdout subjects and on degenerate training data."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pulseloom.domain import ACCELERATION_AXES
from pulseloom.ml import (
    activity_classifier,
    anomalies,
    clusters,
    recommender,
    recovery_model,
    registry,
    training,
)
from pulseloom.ml import stress_classifier as classifier
from pulseloom.operators.stress import MINUTE_KEY
from pulseloom.plans.scratch import materialize
from pulseloom.plans.study import Study
from pulseloom.queries import models, streams
from pulseloom.queries.definitions import build_definition_sql
from pulseloom.sources.literals import create_dataframe
from pulseloom.streaming.stress import BASELINES, LIVE_SCORES
from pulseloom.warehouse.derived_tables import SESSION_COLUMNS
from tests import awkward_study
from tests.builders import (
    collect_as_map,
    append_input_tables,
    sample,
    make_series,
    table,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

HOLDOUT_FILTER = "subject_id RLIKE '[258]$'"


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study(spark, str(data_root / "sf0.1"))


def test_stress_classifier_generalizes_to_holdout_without_label_leakage(
    study, warehouse
):
    labeled_df = materialize(
        classifier.label_minutes(*study.together("rated_stages", "stress"))
    )
    scored_df = classifier.train(warehouse, labeled_df)
    labels_sql = f"""
        SELECT subject_id, session_id, time_window, self_reported_stress >= 6 AS label
        FROM ({build_definition_sql("stress_indicators")}) AS m
        JOIN ({build_definition_sql("session_stage_metrics")}) USING (subject_id, session_type)
        WHERE time_window BETWEEN stage_start_time AND stage_end_time - INTERVAL 1 MINUTE
            AND m.stress_index IS NOT NULL AND self_reported_stress IS NOT NULL"""
    assert_same_rows(
        scored_df.select(scored_df.columns[:4]), run_sql(study.data_dir, labels_sql)
    )

    holdout_pdf = scored_df.where(HOLDOUT_FILTER).toPandas()
    positive_scores, negative_scores = (
        holdout_pdf.stress_probability[holdout_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc > 0.85 and registry.load_metrics(warehouse, classifier.NAME)[
        "auc"
    ] == pytest.approx(auc, abs=0.01)

    flipped_labels_df = labeled_df.withColumn(
        "label", expr(f"label != ({HOLDOUT_FILTER})")
    ).repartition(5)
    assert_same_rows(
        classifier.train(warehouse, flipped_labels_df).drop("label"),
        scored_df.drop("label"),
    )
    single_class_df = classifier.train(
        warehouse, labeled_df.where(f"label OR {HOLDOUT_FILTER}")
    )
    assert set(
        collect_sorted_tuples(single_class_df, "stress_probability", "predicted")
    ) == {(0.5, True)}


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, study, warehouse, tmp_path, stopping
):
    classifier.train(
        warehouse, classifier.label_minutes(*study.together("rated_stages", "stress"))
    )
    tables = awkward_study.build_tables()
    batch_study = Study(spark, append_input_tables(tmp_path / "whole", **tables))
    warehouse.fill_once(BASELINES, batch_study.baselines)

    def append_and_score(rows):
        return streams.stream_stress_scoring(
            spark, append_input_tables(tmp_path, measurements=rows), str(warehouse.root)
        )

    with stopping(warehouse, LIVE_SCORES.parts, "after"):
        append_and_score(tables["measurements"][::2])
    actual_df = append_and_score(tables["measurements"][1::2])
    indicators_df = batch_study.stress.where(
        "session_type = 'STRESS' AND stress_index IS NOT NULL"
    )
    expected_df = classifier.score(
        registry.load_model(warehouse, classifier.NAME), indicators_df
    )
    assert actual_df.count() > 100
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_activity_classifier_generalizes_to_holdout(study, warehouse):
    sessions_df = materialize(
        activity_classifier.extract_session_features(study.measurements)
    )
    masked_df = sessions_df.withColumn(
        "session_type", expr(f"if({HOLDOUT_FILTER}, 'STRESS', session_type)")
    )
    predictions = collect_as_map(
        activity_classifier.train(warehouse, masked_df).where(HOLDOUT_FILTER),
        "session_id",
        "predicted_type",
    )
    assert (
        len(predictions) > 150
        and np.mean(
            [
                session_id.endswith(f"_{label}")
                for session_id, label in predictions.items()
            ]
        )
        > 0.85
    )

    single_class_df = activity_classifier.train(
        warehouse, sessions_df.where(f"session_type = 'AEROBIC' OR {HOLDOUT_FILTER}")
    )
    assert set(collect_sorted_tuples(single_class_df, "predicted_type")) == {
        ("AEROBIC",)
    }
    assert set(
        collect_sorted_tuples(
            activity_classifier.train(warehouse, sessions_df.where(HOLDOUT_FILTER)),
            "predicted_type",
        )
    ) == {(None,)}


def test_recovery_model_outperforms_mean_baseline(study, warehouse):
    workouts_df = materialize(
        recovery_model.build_recovery_examples(study.peaked_samples, study.subjects)
    )
    predictions_df = recovery_model.train(warehouse, workouts_df)
    metrics = registry.load_metrics(warehouse, recovery_model.MODEL_NAME)
    assert (
        metrics["rows"] > 50
        and metrics["mean_absolute_error"] < 0.5 * metrics["error_of_training_mean"]
    )
    labels_df = study.recovery.selectExpr(
        "session_id", "time_to_full_recovery_min AS actual_minutes"
    ).dropna()
    assert_same_rows(
        predictions_df.where("predicted_minutes >= 0").select(labels_df.columns),
        labels_df,
    )

    masked_df = workouts_df.withColumn(
        "actual_minutes", expr(f"if({HOLDOUT_FILTER}, 500, actual_minutes)")
    )
    assert_same_rows(
        recovery_model.train(warehouse, masked_df).drop("actual_minutes"),
        predictions_df.drop("actual_minutes"),
    )


@pytest.mark.parametrize(
    "levels", [[1.0, 1.0], [0.0, 1.0]], ids=["constant", "separable"]
)
def test_logistic_regression_fits_two_rows(spark, levels):
    train_df = create_dataframe(
        spark, zip(levels, (False, True), strict=True), "level DOUBLE, label BOOLEAN"
    )
    model = training.fit_logistic_regression(
        train_df, {"feature": "level", "zero": "0D"}
    )
    probabilities = collect_as_map(model.transform(train_df), "label", "prediction")
    assert 0 < probabilities[False] <= probabilities[True] < 1 and sum(
        probabilities.values()
    ) == pytest.approx(1)


def test_rows_with_all_null_features_are_scored(spark, warehouse):
    rows = [
        ("f1", "a", "STRESS", 0.0),
        ("f3", "b", "AEROBIC", 3.0),
        ("f4", "c", "AEROBIC", 3.0),
    ]
    labels_df = create_dataframe(
        spark, rows, f"{SESSION_COLUMNS}, actual_minutes DOUBLE"
    )
    feature_names = "age bmi resting_pct peak_hr_pct closing_pct mean_hr low_hr upper_hr high_hr hr_swing mean_shake"
    null_features_df = labels_df.withColumns(
        dict.fromkeys(
            [*feature_names.split(), "shake_spread"], lit(None).cast("double")
        )
    )
    assert (
        collect_sorted_tuples(
            activity_classifier.train(warehouse, null_features_df), "predicted_type"
        )
        == [("AEROBIC",)] * 3
    )
    assert (
        recovery_model.train(warehouse, null_features_df)
        .where("predicted_minutes BETWEEN 0 AND 3")
        .count()
        == 3
    )


def create_profiles_df(spark, points):
    rows = [(f"f{index}", *map(float, point)) for index, point in enumerate(points)]
    profiles_df = create_dataframe(
        spark,
        rows,
        "subject_id STRING, "
        + ", ".join(f"{f} DOUBLE" for f in clusters.FEATURE_COLUMNS),
    )
    null_columns = (
        "max_aerobic_intensity",
        "pct_low_hrv",
        "pct_time_stressed",
        "total_aerobic_minutes",
        "age",
        "bmi",
    )
    return profiles_df.withColumns(
        dict.fromkeys(null_columns, lit(None).cast("double"))
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(4).normal(size=(200, 4)),
        np.array(
            [[0.1, 0, 0, 1]] * 60
            + [[0.1, step * 1e-5, 0, 1] for step in range(1, 5)]
            + [[0.1, 9, 9, 1]]
        ),
        np.array([[1, 2, 3, 4], [1, 2, 3, 5]] * 3),
    ],
    ids=["spread", "six_distinct", "two_distinct"],
)
def test_clustering_converges_with_maximum_feasible_cluster_count(spark, points):
    assignments_df = clusters.subject_clusters(create_profiles_df(spark, points))
    assignments_pdf = assignments_df.orderBy(
        expr("int(substr(subject_id, 2))")
    ).toPandas()
    nonconstant_mask = np.ptp(points, axis=0) > 0
    standardized = (points - points.mean(axis=0))[:, nonconstant_mask] / points.std(
        axis=0, ddof=1
    )[nonconstant_mask]
    num_clusters = min(6, len(np.unique(points, axis=0)))
    assert set(assignments_pdf.cluster) == set(range(num_clusters))
    centroids = np.array(
        [
            standardized[assignments_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(standardized[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments_pdf.distance,
        distances[range(len(points)), assignments_pdf.cluster],
        atol=1e-9,
    )
    assert (assignments_pdf.distance <= distances.min(axis=1) + 0.01).all()


def test_anomalies_are_relative_to_session_type_baseline(spark):
    rng, rows = np.random.default_rng(8), []
    for session_type, mean_hr_change in (("STRESS", 0.1), ("AEROBIC", 1.2)):
        for arousal in rng.normal(0, 0.1, 400):
            noise = rng.normal(0, 0.02, 3)
            rows.append(
                (
                    "usual",
                    session_type,
                    arousal,
                    mean_hr_change + arousal + noise[0],
                    noise[1],
                    2 + noise[2],
                )
            )
    rows += [
        ("racing", "STRESS", 0, 1.2, 0, 2),
        ("mismatched", "STRESS", 0.15, -0.05, 0, 2),
    ]
    rows += [
        ("cold", "AEROBIC", 0, 1.2, -9, 2),
        ("racing alone", "STRESS", None, 1.2, None, None),
    ]
    rows += [("blank", "STRESS", None, None, None, None), ("stray", "YOGA", 0, 0, 0, 2)]
    feature_schema = "eda_change_pct DOUBLE, hr_change_pct DOUBLE, temp_delta_celsius DOUBLE, hr_std DOUBLE"
    minutes_df = create_dataframe(
        spark, rows, f"subject_id STRING, session_type STRING, {feature_schema}"
    ).selectExpr(
        "*",
        "subject_id AS session_id",
        "timestamp '2025-01-01' AS time_window",
        "0D AS stress_index",
    )
    scored_df = anomalies.detect_physiological_anomalies(
        minutes_df, materialize(anomalies.fit_physiology_baseline(minutes_df))
    )
    flagged_df = scored_df.where("is_anomaly")
    injected_anomalies = collect_as_map(
        flagged_df.where("subject_id != 'usual'"), "subject_id", "main_response"
    )
    assert (
        injected_anomalies.keys() == {"racing", "racing alone", "mismatched", "cold"}
        and flagged_df.count() < 10
    )
    assert (
        injected_anomalies["racing"],
        injected_anomalies["racing alone"],
        injected_anomalies["cold"],
    ) == ("heart_rate", "heart_rate", "temperature")
    unscored_reasons = collect_as_map(
        scored_df.where("anomaly_score IS NULL"), "subject_id", "unscored_reason"
    )
    assert unscored_reasons == {"blank": "NO_RESPONSE", "stray": "NO_MODEL"}


def test_anomaly_detection_covers_every_minute_and_matches_alert_rate(spark, study):
    scored_df = materialize(
        models.physiological_anomalies(spark, study.data_dir, alert_rate=0.02)
    )
    assert_same_rows(scored_df.select(*MINUTE_KEY), study.minutes.select(*MINUTE_KEY))
    rates_df = (
        scored_df.dropna(subset="anomaly_score")
        .groupBy("session_type")
        .agg(expr("avg(int(is_anomaly)) AS rate"))
    )
    assert list(
        collect_as_map(rates_df, "session_type", "rate").values()
    ) == pytest.approx([0.02] * 3, abs=0.001)


def test_movement_feature_is_axis_invariant(spark):
    rows = [sample("HR", 0, 80, active_axis) for active_axis in ACCELERATION_AXES]
    for active_axis, axis in product(ACCELERATION_AXES, repeat=2):
        rows += make_series(
            axis, [-3, 0, 3] if axis == active_axis else [1, 1, 1], subject=active_axis
        )
    movement_by_axis = collect_as_map(
        activity_classifier.extract_session_features(
            table(spark, "measurements", rows)
        ),
        "subject_id",
        "mean_shake",
    )
    assert movement_by_axis == pytest.approx(dict.fromkeys(ACCELERATION_AXES, 3**0.5))


def test_recommender_falls_back_to_rule_when_model_fails_validation(
    spark, study, warehouse
):
    recommendations_df = models.feature_recommender(
        spark, study.data_dir, str(warehouse.root)
    )
    stress_tracking_df = recommendations_df.where("feature = 'Stress Tracking'")
    assert set(collect_sorted_tuples(stress_tracking_df, "basis", "score")) == {
        ("RULE_MODEL_REJECTED", 0),
        ("RULE_MODEL_REJECTED", 1),
    }
    assert not registry.has_model(warehouse, recommender.model_name("Stress Tracking"))


def test_uptake_model_overrides_rule_when_usage_data_exists(spark, warehouse):
    points = np.random.default_rng(6).uniform(
        [100, 0, 10, 0], [160, 300, 60, 1], size=(300, 4)
    )
    profiles_df = create_profiles_df(spark, points)
    users_df = profiles_df.where("total_meps > 200 AND NOT subject_id LIKE '%1'")
    scored_df = recommender.train(
        warehouse, profiles_df, users_df.withColumn("feature", lit("Stress Tracking"))
    )

    assert (
        registry.load_metrics(warehouse, recommender.model_name("Stress Tracking"))[
            "auc"
        ]
        > 0.95
    )
    recommended_df = scored_df.join(profiles_df, "subject_id").where("recommended")
    assert (
        recommended_df.where("basis = 'UPTAKE'").agg(F.min("total_meps")).first()[0]
        > 150
    )
    assert recommended_df.where(
        "uses_feature"
    ).isEmpty() and scored_df.count() == 5 * len(points)
    assert (
        recommended_df.where("feature = 'Recovery Coach'").count()
        == (points[:, 2] < 25).sum()
    )
