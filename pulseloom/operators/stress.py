"""Per-minute stress scores relative to each subject's resting baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    stddev_samp,
    try_divide,
    when,
)

from pulseloom.domain import SESSION_KEY, TIMESTAMP
from pulseloom.functions.rules import signal_value
from pulseloom.functions.time import MINUTE, add_seconds, floor_time
from pulseloom.operators.timeseries import filter_valid_samples
from pulseloom.plans.skew import join_lookup

STRESS_SIGNALS = ("EDA", "TEMP", "HR")
MINUTE_KEY = (*SESSION_KEY, "time_window")
MINUTE_METRICS = ("avg_eda", "avg_temp", "avg_hr", "hr_std", "eda_std", "eda_range")
BASELINE_METRICS = ("baseline_eda", "baseline_temp", "baseline_hr")
BASELINE_WINDOW_MINUTES = 4

# A minute is classified as stressed if EDA or heart rate exceeds its baseline by more than these fractions.
EDA_CHANGE_THRESHOLD = 0.2
HR_CHANGE_THRESHOLD = 0.15


def minute_samples(measurements: DataFrame) -> DataFrame:
    """Return valid samples of the stress signals with ``time_window``, the timestamp truncated to the minute."""
    samples = filter_valid_samples(measurements, *STRESS_SIGNALS)
    return samples.withColumn("time_window", floor_time(TIMESTAMP, MINUTE))


def minute_signals(measurements: DataFrame) -> DataFrame:
    """Aggregate EDA, temperature and heart rate per session and minute to align their different sample rates."""
    eda, temp, hr = map(signal_value, STRESS_SIGNALS)
    return (
        minute_samples(measurements)
        .groupBy(*MINUTE_KEY)
        .agg(
            avg(eda).alias("avg_eda"),
            avg(temp).alias("avg_temp"),
            avg(hr).alias("avg_hr"),
            stddev_samp(hr).alias("hr_std"),
            stddev_samp(eda).alias("eda_std"),
            (F.max(eda) - F.min(eda)).alias("eda_range"),
        )
    )


def resting_levels(minute_metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each subject's resting levels over the baseline windows of their sessions.

    Includes minutes that begin less than four minutes after the session's earliest start time in ``sessions``.
    """
    baseline_cutoffs = sessions.groupBy("session_id").agg(
        add_seconds(
            F.min("session_start_time"), BASELINE_WINDOW_MINUTES * MINUTE
        ).alias("opening_end")
    )
    return (
        join_lookup(minute_metrics, baseline_cutoffs, ["session_id"], "time_window")
        .filter(col("time_window") < col("opening_end"))
        .groupBy("subject_id")
        .agg(
            avg("avg_eda").alias("baseline_eda"),
            avg("avg_temp").alias("baseline_temp"),
            avg("avg_hr").alias("baseline_hr"),
            stddev_samp("avg_hr").alias("baseline_hr_std"),
        )
    )


def subject_baselines(minute_metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``resting_levels`` for subjects with an EDA baseline, which stress scoring requires."""
    return resting_levels(minute_metrics, sessions).filter(
        col("baseline_eda").isNotNull()
    )


def _change_from_baseline(signal: str) -> Column:
    baseline = col(f"baseline_{signal}")
    return try_divide(col(f"avg_{signal}") - baseline, baseline)


def stress_indicators(
    minute_metrics: DataFrame, baselines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the changes from baseline, the stress index and the stress state.

    Use a left join to keep subjects without a baseline. The ``*_change_pct`` columns are fractions. The index is
    not clamped and is null if any term is null. The state depends only on the changes and is never null.
    """
    eda_change = _change_from_baseline("eda")
    hr_change = _change_from_baseline("hr")
    temp_delta = col("avg_temp") - col("baseline_temp")
    hr_stability = 1 - col("hr_std") / 100
    exceeds_threshold = (eda_change > EDA_CHANGE_THRESHOLD) | (
        hr_change > HR_CHANGE_THRESHOLD
    )
    baseline_lookup = baselines.select("subject_id", *BASELINE_METRICS)
    return join_lookup(
        minute_metrics, baseline_lookup, ["subject_id"], "time_window", how
    ).withColumns(
        {
            "eda_change_pct": eda_change,
            "hr_change_pct": hr_change,
            "temp_delta_celsius": temp_delta,
            "stress_index": 0.4 * eda_change
            + 0.3 * hr_change
            + 0.2 * temp_delta / 2
            + 0.1 * hr_stability,
            "stress_state": when(exceeds_threshold, "STRESSED").otherwise("CALM"),
        }
    )


def stress_scores(minute_metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute ``stress_indicators`` for ``minute_metrics`` using baselines derived from the same data."""
    return stress_indicators(
        minute_metrics, subject_baselines(minute_metrics, sessions)
    )


def is_stressed() -> Column:
    """Check whether a scored minute is STRESSED."""
    return col("stress_state") == "STRESSED"


def session_stress(
    sessions: DataFrame, measurements: DataFrame, stress: DataFrame
) -> DataFrame:
    """Enrich each session dimension row with its sample count and a summary of its per-minute stress scores."""
    stress_summary = stress.groupBy("session_id").agg(
        count("*").alias("scored_minutes"),
        count_if(is_stressed()).alias("stressed_minutes"),
        avg("stress_index").alias("avg_stress_index"),
        F.max("stress_index").alias("peak_stress_index"),
    )
    return (
        sessions.drop("session_date", "duration_minutes")
        .join(
            measurements.groupBy("session_id").agg(count("*").alias("row_count")),
            "session_id",
            "left",
        )
        .join(stress_summary, "session_id", "left")
        .fillna(0, ["row_count", "scored_minutes", "stressed_minutes"])
    )


def top_stress_moments(stress: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` stressed minutes, ordered by descending stress index."""
    return (
        stress.filter(is_stressed())
        .select(*MINUTE_KEY, "stress_index", "eda_change_pct", "hr_change_pct")
        .orderBy(desc_nulls_last("stress_index"), *MINUTE_KEY)
        .limit(top)
    )
