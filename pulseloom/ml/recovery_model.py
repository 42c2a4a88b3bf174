"""Predict time to full recovery from the data available when intense exercise ends."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    log,
    percentile,
    rint,
    try_divide,
    when,
)

from pulseloom.domain import SESSION_KEY, TIMESTAMP
from pulseloom.functions.time import MINUTE, seconds_between
from pulseloom.ml import registry, training
from pulseloom.operators.recovery import is_recovered
from pulseloom.operators.zones import intensity
from pulseloom.warehouse import Warehouse

MODEL_NAME = "recovery_time_model"
_FINAL_WINDOW_SECONDS = 10

# Recovery times range from seconds to half an hour, so the target is log-transformed. The offset avoids log(0).
_LOG_OFFSET_MINUTES = 0.1


def _impute_and_clip_sql(
    column: str, lower: float, default: float, upper: float
) -> str:
    return f"double(least(greatest(coalesce({column}, {default}), {lower}), {upper}))"


# Numeric features are clipped to a plausible range, and nulls are imputed with a typical value.
FEATURES = {
    "years": _impute_and_clip_sql("age", 15, 35, 85),
    "body_mass": _impute_and_clip_sql("bmi", 15, 25, 45),
    "resting_level": _impute_and_clip_sql("resting_pct", 15, 33, 45),
    "peak_level": _impute_and_clip_sql("peak_hr_pct", 80, 90, 110),
    "closing_level": _impute_and_clip_sql("closing_pct", 75, 82, 95),
    "sprints": "double(session_type = 'ANAEROBIC')",
}


def build_recovery_examples(
    samples_with_peak: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Build one example per fully recovered session, with the recovery time as the ``actual_minutes`` target.

    Features use only data available before recovery starts. The target matches ``recovery_time``, but is
    computed here in the same pass over the samples as the features.
    """
    seconds_since_peak = seconds_between("peak_time", TIMESTAMP)
    intensity_pct = when(seconds_since_peak <= 0, intensity() * 100)
    recovery_seconds = when(
        (seconds_since_peak >= 0) & is_recovered(), floor(seconds_since_peak)
    )
    final_intensity_pct = when(
        seconds_since_peak > -_FINAL_WINDOW_SECONDS, intensity_pct
    )
    intensity_histogram = samples_with_peak.groupBy(
        *SESSION_KEY, "peak_hr_pct", rint(intensity_pct).alias("level")
    ).agg(
        count("*").alias("samples"),
        F.sum(final_intensity_pct).alias("closing_sum"),
        count(final_intensity_pct).alias("closing_samples"),
        F.min(recovery_seconds).alias("recovered_after"),
    )
    return (
        intensity_histogram.groupBy(*SESSION_KEY, "peak_hr_pct")
        .agg(
            percentile("level", 0.05, col("samples")).alias("resting_pct"),
            try_divide(F.sum("closing_sum"), F.sum("closing_samples")).alias(
                "closing_pct"
            ),
            (F.min("recovered_after") / MINUTE).alias("actual_minutes"),
        )
        .dropna(subset="actual_minutes")
        .join(subjects.select("subject_id", "age", "bmi"), "subject_id", "left")
    )


def _fit_model(sessions: DataFrame, target_stats: Row) -> PipelineModel:
    if target_stats.shortest == target_stats.longest:
        return training.constant_model(
            "double(NULL)"
            if target_stats.mean is None
            else f"{target_stats.shortest!r}D"
        )
    minutes_sql = f"exp(log_minutes) - {_LOG_OFFSET_MINUTES}"
    return training.fit(
        sessions.withColumn("target", log(col("actual_minutes") + _LOG_OFFSET_MINUTES)),
        FEATURES,
        LinearRegression(
            labelCol="target",
            predictionCol="log_minutes",
            solver="normal",
            regParam=0.02,
        ),
        training.make_column_transformer(
            {
                "prediction": f"least(greatest({minutes_sql}, {target_stats.shortest!r}D), {target_stats.longest!r}D)"
            }
        ),
    )


def train(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Fit on the training split of ``build_recovery_examples`` output, save the model and score all sessions.

    Predictions are clipped to the range seen in training. The saved metrics include the held-out mean absolute
    error of both the model and a baseline that always predicts the training mean.
    """
    examples = training.split_by_subject(sessions)
    train_df = training.filter_training_rows(examples)
    actual = col("actual_minutes")
    target_stats = train_df.agg(
        F.min(actual).alias("shortest"),
        avg(actual).alias("mean"),
        F.max(actual).alias("longest"),
    ).first()
    model = _fit_model(train_df, target_stats)
    scored_df = model.transform(examples).select(
        *SESSION_KEY, "held_out", actual, col("prediction").alias("predicted_minutes")
    )
    metrics = scored_df.filter("held_out").agg(
        count("*").alias("rows"),
        avg(F.abs(actual - col("predicted_minutes"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(target_stats.mean))).alias("error_of_training_mean"),
    )
    registry.save_model(warehouse, MODEL_NAME, model, metrics.first().asDict())
    return scored_df
