"""Classify sessions as stress, aerobic or anaerobic from heart rate and wrist movement."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from pulseloom.domain import ACCELERATION_AXES, SESSION_KEY, SESSION_TYPES, TIMESTAMP
from pulseloom.functions.rules import map_lookup, signal_value
from pulseloom.functions.time import MINUTE, floor_time
from pulseloom.ml import registry, training
from pulseloom.operators.timeseries import filter_valid_samples
from pulseloom.warehouse import Warehouse

MODEL_NAME = "activity_classifier"
_VALID_HR_RANGE = (30, 220)

# Exercise raises heart rate well above rest. It plateaus during steady cycling and fluctuates during sprints.
FEATURES = {
    "level": "coalesce(high_hr / 100, 1D)",
    "lift": "coalesce(ln(high_hr / low_hr), 0D)",
    "time_high": "coalesce(tanh((mean_hr - low_hr) / (high_hr - low_hr + 10)), 0D)",
    "plateau": "coalesce((upper_hr - low_hr) / (high_hr - low_hr + 10), 0D)",
    "swing": "coalesce(tanh(10 * hr_swing / (high_hr - low_hr + 10)), 0D)",
    "movement": "coalesce(tanh(2 * mean_shake), 0D)",
    "bursts": "coalesce(tanh(2 * shake_spread), 0D)",
    "no_movement_data": "double(mean_shake IS NULL)",
}


def _movement_intensity() -> Column:
    """Return an aggregate for the square root of the mean per-axis variance, which is invariant to device orientation."""
    variances = [var_samp(signal_value(axis)) for axis in ACCELERATION_AXES]
    total_variance = sum(coalesce(variance, lit(0.0)) for variance in variances)
    return sqrt(
        try_divide(
            total_variance,
            sum(variance.isNotNull().cast("int") for variance in variances),
        )
    )


def extract_session_features(measurements: DataFrame) -> DataFrame:
    """Aggregate per-minute heart rate and movement into features for each session that has heart rate data."""
    hr = signal_value("HR")
    valid_hr = when(hr.between(*_VALID_HR_RANGE), hr)
    minute_stats = (
        filter_valid_samples(measurements, "HR", *ACCELERATION_AXES)
        .filter(col("session_type").isin(*SESSION_TYPES))
        .groupBy(*SESSION_KEY, floor_time(TIMESTAMP, MINUTE))
        .agg(
            count(hr).alias("hr_values"),
            avg(valid_hr).alias("hr"),
            stddev_samp(valid_hr).alias("hr_swing"),
            _movement_intensity().alias("shake"),
        )
    )
    # Rounded heart rates have fewer than 200 distinct values, so exact percentiles need little memory.
    hr_percentiles = percentile(rint("hr"), [0.1, 0.7, 0.95])
    return (
        minute_stats.groupBy(*SESSION_KEY)
        .agg(
            F.sum("hr_values").alias("hr_values"),
            avg("hr").alias("mean_hr"),
            *(
                hr_percentiles[i].alias(f"{name}_hr")
                for i, name in enumerate(("low", "upper", "high"))
            ),
            avg("hr_swing").alias("hr_swing"),
            avg("shake").alias("mean_shake"),
            stddev_samp("shake").alias("shake_spread"),
        )
        .filter(col("hr_values") > 0)
    )


def _fit(sessions: DataFrame) -> PipelineModel:
    labels = sorted(
        name for (name,) in sessions.select("session_type").distinct().collect()
    )
    if len(labels) < 2:
        return training.constant_model(f"'{labels[0]}'" if labels else "string(NULL)")
    indexed_df = sessions.withColumn(
        "target",
        map_lookup("session_type", {label: float(i) for i, label in enumerate(labels)}),
    )
    return training.fit(
        indexed_df,
        FEATURES,
        LogisticRegression(
            labelCol="target", predictionCol="type_number", regParam=0.01, tol=1e-4
        ),
        IndexToString(inputCol="type_number", outputCol="prediction", labels=labels),
    )


def train(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Fit on the training split of ``extract_session_features`` output, save the model and classify all sessions."""
    examples = training.split_by_subject(sessions)
    model = _fit(training.filter_training_rows(examples))
    scored_df = model.transform(examples).select(
        *SESSION_KEY, "held_out", col("prediction").alias("predicted_type")
    )
    is_correct = (col("predicted_type") == col("session_type")).cast("int")
    metrics = scored_df.filter("held_out").agg(
        count("*").alias("rows"), avg(is_correct).alias("accuracy")
    )
    registry.save_model(warehouse, MODEL_NAME, model, metrics.first().asDict())
    return scored_df
