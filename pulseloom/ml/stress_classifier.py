"""Predict self-reported stress from one minute of physiological data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pulseloom.domain import STRESS
from pulseloom.functions.time import MINUTE, add_seconds
from pulseloom.ml import registry, training
from pulseloom.operators.stages import STAGE_KEY, with_stage_start
from pulseloom.plans.skew import join_lookup
from pulseloom.warehouse import Warehouse

NAME = "stress_classifier"
STRESSED_RATING_THRESHOLD = 6

# Features are bounded with tanh so that a single sensor artefact cannot dominate the fit.
FEATURES = {
    "eda_response": "tanh(eda_change_pct)",
    "hr_response": "tanh(4 * hr_change_pct)",
    "temp_response": "tanh(temp_delta_celsius)",
    "hr_unrest": "tanh(hr_std / 10)",
    "eda_unrest": "tanh(2 * try_divide(eda_range, abs(baseline_eda)))",
}


def label_minutes(rated_stages: DataFrame, stress: DataFrame) -> DataFrame:
    """Add a boolean ``label`` to stress-session minutes by thresholding their stage's self-reported rating.

    Only minutes that have a stress index and fall entirely within a rated stage are returned.
    """
    minutes = stress.filter(
        (col("session_type") == STRESS) & col("stress_index").isNotNull()
    )
    labels = rated_stages.select(
        *STAGE_KEY,
        "stage_end_time",
        (col("self_reported_stress") >= STRESSED_RATING_THRESHOLD).alias("label"),
    ).dropna()
    minutes_with_stage = with_stage_start(minutes, rated_stages, "time_window")
    return join_lookup(minutes_with_stage, labels, STAGE_KEY, "time_window").filter(
        add_seconds("time_window", MINUTE) <= col("stage_end_time")
    )


def score(model: PipelineModel, stress: DataFrame) -> DataFrame:
    """Add ``stress_probability`` and ``predicted`` to each minute. Both are null where ``stress_index`` is null."""
    probability = when(col("stress_index").isNotNull(), col("prediction"))
    return model.transform(stress).select(
        *stress.columns,
        probability.alias("stress_probability"),
        (probability >= 0.5).alias("predicted"),
    )


def train(warehouse: Warehouse, minutes: DataFrame) -> DataFrame:
    """Fit on the training split of ``label_minutes`` output, save the model and score all minutes."""
    examples = training.split_by_subject(minutes)
    features = {
        name: f"coalesce({expression}, 0D)" for name, expression in FEATURES.items()
    }
    model = training.fit_logistic_regression(
        training.filter_training_rows(examples), features
    )
    scored_df = score(model, examples)
    registry.save_model(
        warehouse,
        NAME,
        model,
        training.evaluate_classifier(scored_df, "stress_probability"),
    )
    return scored_df.select(
        "subject_id",
        "session_id",
        "time_window",
        "label",
        "held_out",
        "stress_probability",
        "predicted",
    )
