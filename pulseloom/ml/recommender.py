"""Recommend product features to subjects whose profiles resemble those of existing users."""

import logging
import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from pulseloom.ml import registry, training
from pulseloom.operators.segments import FEATURE_RULES
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.warehouse import Warehouse

log = logging.getLogger(__name__)

STRESS_FEATURE = "Stress Tracking"
_NUM_FOLDS = 3

# (typical value, scale) for each profile column. Nulls are imputed with the typical value.
_FEATURE_SCALING = {
    "age": (35, 15),
    "bmi": (25, 5),
    "avg_aerobic_hr": (125, 25),
    "total_meps": (100, 100),
    "avg_rmssd": (30, 25),
    "pct_low_hrv": (0.5, 0.5),
    "avg_stress_level": (0.3, 0.3),
    "pct_time_stressed": (0.4, 0.4),
}
FEATURES = {
    f"scaled_{name}": f"coalesce(tanh(({name} - {typical}D) / {scale}D), 0D)"
    for name, (typical, scale) in _FEATURE_SCALING.items()
}


def model_name(feature: str) -> str:
    """Return the registry name of a product feature's model."""
    return "uptake_" + re.sub(r"\W+", "_", feature.lower())


def _build_recommendations(
    subjects: DataFrame, feature: str, basis: str, score: Column, is_eligible: Column
) -> DataFrame:
    return subjects.select(
        "subject_id",
        lit(feature).alias("feature"),
        lit(basis).alias("basis"),
        "held_out",
        col("label").alias("uses_feature"),
        score.alias("score"),
        (is_eligible & ~col("label")).alias("recommended"),
    )


def _rule_condition(feature: str) -> Column:
    return coalesce(expr(FEATURE_RULES[feature]), lit(False))


def _outperforms_baselines(train_df: DataFrame, feature: str) -> bool:
    """Check whether the model significantly outperforms the base-rate and rule baselines in cross-validation.

    An improvement is significant if the mean reduction in squared error exceeds twice its standard error.
    """
    fold = pmod(xxhash64("subject_id"), lit(_NUM_FOLDS))
    label = col("label").cast("double")

    def compute_fold_gains(fold_index: int) -> DataFrame:
        fold_train_df = train_df.filter(fold != fold_index)
        validation_df = train_df.filter(fold == fold_index)
        rule_rates = (
            coalesce(avg(when(_rule_condition(feature) == matches, label)), avg(label))
            for matches in (True, False)
        )
        base_rate, matched_rate, unmatched_rate = fold_train_df.agg(
            avg(label), *rule_rates
        ).first()
        baselines = {
            "base_rate": lit(base_rate),
            "rule": when(_rule_condition(feature), matched_rate).otherwise(
                unmatched_rate
            ),
        }
        model_error = F.pow(col("prediction") - label, 2)
        scored_df = training.fit_logistic_regression(fold_train_df, FEATURES).transform(
            validation_df
        )
        return scored_df.select(
            *(
                (F.pow(baseline - label, 2) - model_error).alias(name)
                for name, baseline in baselines.items()
            )
        )

    gains_df = reduce(
        DataFrame.union,
        run_concurrently(
            train_df.sparkSession,
            *(partial(compute_fold_gains, i) for i in range(_NUM_FOLDS)),
        ),
    )
    significance_checks = (
        avg(gain) * sqrt(count(gain)) > 2 * stddev_samp(gain)
        for gain in gains_df.columns
    )
    return all(gains_df.agg(*significance_checks).first())


def _recommend_by_model(
    warehouse: Warehouse, subjects: DataFrame, feature: str, base_rate: float
) -> DataFrame:
    train_df = training.filter_training_rows(subjects)
    if not _outperforms_baselines(train_df, feature):
        log.warning(
            "Profiles predict the uptake of %s no better than its base rate or rule do.",
            feature,
        )
        return _recommend_by_rule(subjects, feature, "RULE_MODEL_REJECTED")
    model = training.fit_logistic_regression(train_df, FEATURES)
    scored_df = model.transform(subjects)
    probability = col("prediction")
    registry.save_model(
        warehouse,
        model_name(feature),
        model,
        training.evaluate_classifier(scored_df, "prediction"),
    )
    return _build_recommendations(
        scored_df, feature, "UPTAKE", probability, probability > base_rate
    )


def _recommend_by_rule(
    subjects: DataFrame, feature: str, basis: str = "RULE_NO_UPTAKE"
) -> DataFrame:
    return _build_recommendations(
        subjects,
        feature,
        basis,
        _rule_condition(feature).cast("double"),
        _rule_condition(feature),
    )


def train(warehouse: Warehouse, profiles: DataFrame, uptake: DataFrame) -> DataFrame:
    """Score every product feature for every subject. ``uptake`` has one (``subject_id``, ``feature``) row per use.

    If a feature's uptake is predictable on the training split, its model is saved and the feature is recommended
    to non-users whose predicted probability exceeds the base rate. Other features fall back to their fixed rule,
    with the reason recorded in ``basis``.
    """
    uptake_by_subject = uptake.filter(col("feature").isin(*FEATURE_RULES)).groupBy(
        "subject_id"
    )
    subjects = training.split_by_subject(
        profiles.select("subject_id", *_FEATURE_SCALING).join(
            uptake_by_subject.agg(collect_set("feature").alias("used")),
            "subject_id",
            "left",
        )
    )
    labels = {
        feature: coalesce(array_contains("used", feature), lit(False))
        for feature in FEATURE_RULES
    }
    base_rates = (
        training.filter_training_rows(subjects)
        .agg(*(avg(label.cast("int")) for label in labels.values()))
        .first()
    )
    recommendations = []
    for (feature, label), base_rate in zip(labels.items(), base_rates, strict=True):
        labelled_df = subjects.withColumn("label", label)
        has_both_labels = base_rate is not None and 0 < base_rate < 1
        recommendations.append(
            _recommend_by_model(warehouse, labelled_df, feature, base_rate)
            if has_both_labels
            else _recommend_by_rule(labelled_df, feature)
        )
    return reduce(DataFrame.union, recommendations)
