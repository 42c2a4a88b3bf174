"""Physiological metrics per protocol stage, and validation of the stress index against self-reported stress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_samp,
    explode,
    floor,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from pulseloom.domain import ACCELERATION_AXES, SESSION_KEY, STRESS, TIMESTAMP
from pulseloom.functions.numeric import stable_stddev
from pulseloom.functions.rules import (
    age_predicted_max_hr,
    bucketize,
    protocol_version,
    signal_value,
)
from pulseloom.functions.time import seconds_between
from pulseloom.operators import hrv
from pulseloom.operators.stages import (
    RECORDING_KEY,
    STAGE_KEY,
    with_stage_aggregates,
    with_stage_start,
)
from pulseloom.operators.stress import STRESS_SIGNALS
from pulseloom.operators.timeseries import pivot_signals, filter_valid_samples
from pulseloom.operators.zones import TOP_ZONE, TRAINING_ZONES
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup, with_lag_and_lead, with_running_total

PHYSIOLOGICAL_SIGNALS = (*STRESS_SIGNALS, "IBI")
RESPONSE_SIGNALS = ("EDA", *ACCELERATION_AXES)

# Conventional minimum trough-to-peak amplitude of a skin conductance response, in microsiemens.
MIN_RESPONSE_AMPLITUDE = 0.05


def _select_stress_index(stress: DataFrame) -> DataFrame:
    return stress.select(
        *RECORDING_KEY, col("time_window").alias(TIMESTAMP), "stress_index"
    )


def assign_samples_to_stages(
    stages: DataFrame, measurements: DataFrame, *signal_types: str
) -> DataFrame:
    """Add ``stage_start_time`` to valid samples of the given signals, materialized so all metrics reuse one join."""
    samples = filter_valid_samples(measurements, *signal_types).select(
        *SESSION_KEY, TIMESTAMP, "signal_type", "value"
    )
    return materialize(with_stage_start(samples, stages, TIMESTAMP))


def session_stage_metrics(
    stages: DataFrame, stress: DataFrame, samples: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add heart rate, HRV, EDA, temperature and stress metrics to each stage.

    ``samples`` must come from ``assign_samples_to_stages`` and cover at least ``PHYSIOLOGICAL_SIGNALS``.
    """
    beats = hrv.filter_valid_beats(samples, keep=["stage_start_time"])
    metric_inputs = (
        filter_valid_samples(samples, *STRESS_SIGNALS)
        .unionByName(hrv.beat_pairs(beats), allowMissingColumns=True)
        .unionByName(
            with_stage_start(_select_stress_index(stress), stages, TIMESTAMP),
            allowMissingColumns=True,
        )
    )
    eda, temp, hr = map(signal_value, STRESS_SIGNALS)
    agg_exprs = [
        avg(hr).alias("avg_hr"),
        F.max(hr).alias("max_hr"),
        F.min(hr).alias("min_hr"),
        stddev_samp(hr).alias("hr_std"),
        struct(*hrv.hrv_aggregates()).alias("beats"),
        avg(eda).alias("avg_eda"),
        F.max(eda).alias("max_eda"),
        avg(temp).alias("avg_temp"),
        avg("stress_index").alias("stress_index"),
    ]
    baseline_temps = baselines.select("subject_id", "baseline_temp")
    has_enough_beats = col("beats.beat_count") >= hrv.MIN_BEATS
    return (
        with_stage_aggregates(
            join_lookup(
                stages, baseline_temps, ["subject_id"], "stage_start_time", "left"
            ),
            metric_inputs,
            agg_exprs,
        )
        .withColumns(
            {
                f"hrv_{m}": when(has_enough_beats, col("beats")[m])
                for m in ("sdnn", "rmssd", "pnn50")
            }
        )
        .withColumn("temp_change_from_baseline", col("avg_temp") - col("baseline_temp"))
        .drop("beats", "baseline_temp")
    )


def _count_eda_responses(eda_series: DataFrame, min_amplitude: float) -> DataFrame:
    """Count the EDA peaks per stage that rise at least ``min_amplitude`` above the preceding trough."""
    rising_before = coalesce(col("eda") > col("previous.eda"), lit(False))
    rising_after = col("following.eda") > col("eda")
    turning_points = eda_series.filter(rising_before != rising_after).select(
        *STAGE_KEY, TIMESTAMP, "eda"
    )
    # Troughs and peaks alternate, so only a peak can be higher than the previous turning point.
    return (
        with_lag_and_lead(turning_points, STAGE_KEY, [TIMESTAMP, "eda"])
        .filter(col("eda") - col("previous.eda") >= min_amplitude)
        .groupBy(*STAGE_KEY)
        .agg(count("*").alias("responses"))
    )


def stage_eda_and_movement(
    stages: DataFrame, samples: DataFrame, min_amplitude: float = MIN_RESPONSE_AMPLITUDE
) -> DataFrame:
    """Add EDA area under the curve, EDA response count and wrist movement metrics to each stage.

    ``samples`` must come from ``assign_samples_to_stages`` and cover at least ``RESPONSE_SIGNALS``. Samples with
    the same signal and timestamp are deduplicated to the maximum value. Movement includes gravity.
    """
    stage_samples = samples.dropna(subset="stage_start_time")
    magnitude = sqrt(sum(F.pow(axis.lower(), 2) for axis in ACCELERATION_AXES)).alias(
        "magnitude"
    )
    movement = pivot_signals(stage_samples, ACCELERATION_AXES, STAGE_KEY).select(
        *STAGE_KEY, magnitude
    )
    eda_series = with_lag_and_lead(
        pivot_signals(stage_samples, ["EDA"], STAGE_KEY).dropna(),
        STAGE_KEY,
        [TIMESTAMP, "eda"],
    )
    trapezoid_area = (
        (col("eda") + col("previous.eda"))
        / 2
        * seconds_between(f"previous.{TIMESTAMP}", TIMESTAMP)
    )
    metric_inputs = (
        eda_series.select(
            *STAGE_KEY,
            coalesce(trapezoid_area, lit(0.0)).alias("area"),
            lit(0).alias("responses"),
        )
        .unionByName(
            _count_eda_responses(eda_series, min_amplitude), allowMissingColumns=True
        )
        .unionByName(movement, allowMissingColumns=True)
    )
    agg_exprs = [
        F.sum("area").alias("eda_auc"),
        F.sum("responses").alias("eda_peaks_count"),
        F.sum("magnitude").alias("total_movement_magnitude"),
        avg("magnitude").alias("avg_acceleration"),
    ]
    return with_stage_aggregates(stages, metric_inputs, agg_exprs)


def with_exertion_level(metrics: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``exertion_level``: the training zone of the stage's mean heart rate; null if heart rate or age is missing."""
    max_hr_fraction = try_divide("avg_hr", age_predicted_max_hr())
    return (
        join_lookup(
            metrics,
            subjects.select("subject_id", "age"),
            ["subject_id"],
            "stage_start_time",
            "left",
        )
        .withColumn(
            "exertion_level",
            when(
                max_hr_fraction.isNotNull(),
                bucketize(max_hr_fraction, TRAINING_ZONES, TOP_ZONE),
            ),
        )
        .drop("age")
    )


def _with_mean_rank(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_rank`` within each protocol version; ties share their mean rank."""
    keys = ["protocol_version", column]
    tie_counts = df.groupBy(*keys).agg(count("*").alias("ties"))
    # atan maps all real values to a bounded number of range buckets, which are narrowest around zero.
    range_bucket = floor(atan(column) * 4096)
    cumulative_counts = with_running_total(
        tie_counts, ["protocol_version"], column, range_bucket, col("ties"), "last_rank"
    )
    ranks = cumulative_counts.select(
        *keys, (col("last_rank") - (col("ties") - 1) / 2).alias(f"{column}_rank")
    )
    return join_lookup(df, ranks, keys, "stage_start_time")


def _correlation(left: str, right: str) -> Column:
    return try_divide(
        covar_samp(left, right), stable_stddev(left) * stable_stddev(right)
    )


def stress_index_validation(rated_stages: DataFrame, stress: DataFrame) -> DataFrame:
    """Correlate each stage's mean stress index with its rating, per protocol version and overall (ALL)."""
    minute_scores = _select_stress_index(stress.filter(col("session_type") == STRESS))
    assigned_scores = with_stage_start(minute_scores, rated_stages, TIMESTAMP)
    pairs = materialize(
        with_stage_aggregates(
            rated_stages, assigned_scores, [avg("stress_index").alias("index")]
        )
        .select(*STAGE_KEY, "index", col("self_reported_stress").alias("rating"))
        .dropna()
        .withColumn("protocol_version", explode(array(protocol_version(), lit("ALL"))))
    )
    return (
        _with_mean_rank(_with_mean_rank(pairs, "rating"), "index")
        .groupBy("protocol_version")
        .agg(
            count("*").alias("stages"),
            count_distinct("subject_id").alias("subjects"),
            avg("index").alias("avg_stress_index"),
            avg("rating").alias("avg_self_reported"),
            _correlation("index", "rating").alias("pearson_r"),
            _correlation("index_rank", "rating_rank").alias("spearman_r"),
        )
    )
