"""Model training queries. Each model is saved to the warehouse with its evaluation metrics on held-out subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseloom.ml import activity_classifier as activity
from pulseloom.ml import anomalies, clusters, recommender, recovery_model
from pulseloom.ml import stress_classifier as stress
from pulseloom.operators.stress import resting_levels, stress_indicators
from pulseloom.plans.scratch import materialize
from pulseloom.plans.study import Study
from pulseloom.sources.inputs import has_table
from pulseloom.warehouse import Warehouse


def stress_classifier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a classifier for self-reported stress on per-minute physiology and score the labelled minutes."""
    labelled_minutes = stress.label_minutes(
        *Study(spark, data_dir).together("rated_stages", "stress")
    )
    return stress.train(Warehouse(spark, warehouse_dir), labelled_minutes)


def activity_classifier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a session type classifier on signal features and classify every session."""
    session_features = activity.extract_session_features(
        Study(spark, data_dir).measurements
    )
    return activity.train(Warehouse(spark, warehouse_dir), session_features)


def recovery_time_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a model on workout intensity and body measurements and predict the time to full recovery."""
    study = Study(spark, data_dir)
    examples = recovery_model.build_recovery_examples(
        study.peaked_samples, study.subjects
    )
    return recovery_model.train(Warehouse(spark, warehouse_dir), examples)


def subject_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects into six clusters by profile and return each subject's cluster and rule-based segment."""
    return clusters.subject_clusters(Study(spark, data_dir).profiles)


def physiological_anomalies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    alert_rate: float = anomalies.ALERT_RATE,
) -> DataFrame:
    """Fit and store a physiological baseline per session type, then score every minute against it."""
    study = Study(spark, data_dir)
    minutes = materialize(
        stress_indicators(
            study.minutes, resting_levels(study.minutes, study.sessions), "left"
        )
    )
    baseline = anomalies.fit_physiology_baseline(minutes, alert_rate)
    stored_baseline = Warehouse(spark, warehouse_dir).replace(
        anomalies.PHYSIOLOGY_BASELINE, baseline
    )
    return anomalies.detect_physiological_anomalies(minutes, stored_baseline)


def feature_recommender(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every product feature for every subject, using uptake where it is recorded and predictable.

    Uptake is read from ``stress_feature_users`` and the optional ``feature_uptake`` table, which covers any feature.
    """
    study = Study(spark, data_dir)
    uptake = study.table("stress_feature_users").withColumn(
        "feature", lit(recommender.STRESS_FEATURE)
    )
    if has_table(spark, data_dir, "feature_uptake"):
        uptake = uptake.unionByName(
            study.table("feature_uptake"), allowMissingColumns=True
        )
    return recommender.train(Warehouse(spark, warehouse_dir), study.profiles, uptake)
