"""Heart rate recovery metrics after high-intensity exercise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

from pulseloom.domain import SESSION_KEY, TIMESTAMP
from pulseloom.functions.numeric import percentage
from pulseloom.functions.time import MINUTE, whole_seconds_between
from pulseloom.operators.zones import HIGH_INTENSITY_ZONES, intensity
from pulseloom.plans.skew import join_lookup

RECOVERY_THRESHOLDS_PCT = (25, 50, 75)
RECOVERED_INTENSITY = 0.6


def exercise_peaks(zones: DataFrame) -> DataFrame:
    """Return the peak heart rate of each session that reached high intensity.

    ``peak_time`` is the last high-intensity timestamp, when recovery begins; the peak itself may occur earlier.
    """
    return (
        zones.filter(col("training_zone").isin(*HIGH_INTENSITY_ZONES))
        .groupBy(*SESSION_KEY, "estimated_max_hr")
        .agg(
            F.max("current_hr").alias("peak_hr"),
            F.max("hr_percentage").alias("peak_hr_pct"),
            F.max(TIMESTAMP).alias("peak_time"),
        )
    )


def with_peaks(samples: DataFrame, peaks: DataFrame) -> DataFrame:
    """Join exercise samples to their session's peak, dropping sessions that are not in ``peaks``.

    ``peaks`` already includes ``estimated_max_hr``, which avoids a second join to the subjects table.
    """
    return join_lookup(
        samples.select(*SESSION_KEY, TIMESTAMP, "current_hr"),
        peaks,
        SESSION_KEY,
        TIMESTAMP,
    )


def is_recovered() -> Column:
    """Return a predicate matching samples whose intensity is below ``RECOVERED_INTENSITY``."""
    return intensity() < RECOVERED_INTENSITY


def recovery_timeline(samples_with_peaks: DataFrame) -> DataFrame:
    """Keep ``with_peaks`` samples from ``peak_time`` onward, adding elapsed time and percentage drop from the peak."""
    return samples_with_peaks.filter(col(TIMESTAMP) >= col("peak_time")).select(
        *SESSION_KEY,
        "peak_hr",
        "peak_hr_pct",
        "peak_time",
        TIMESTAMP,
        "current_hr",
        whole_seconds_between("peak_time", TIMESTAMP).alias("seconds_since_peak"),
        percentage(col("peak_hr") - col("current_hr"), "peak_hr").alias("recovery_pct"),
        when(is_recovered(), "RECOVERED")
        .otherwise("RECOVERING")
        .alias("recovery_status"),
    )


def recovery_time(timeline: DataFrame) -> DataFrame:
    """Compute the minutes to first reach each recovery threshold and the overall recovery rate per session."""
    elapsed = col("seconds_since_peak")
    recovery_pct = col("recovery_pct")

    def minutes_until(condition: Column) -> Column:
        return F.min(when(condition, elapsed)) / MINUTE

    return timeline.groupBy(*SESSION_KEY, "peak_hr", "peak_hr_pct").agg(
        *(
            minutes_until(recovery_pct >= threshold).alias(
                f"time_to_{threshold}pct_recovery_min"
            )
            for threshold in RECOVERY_THRESHOLDS_PCT
        ),
        minutes_until(col("recovery_status") == "RECOVERED").alias(
            "time_to_full_recovery_min"
        ),
        try_divide(F.max(recovery_pct), F.max(elapsed) / MINUTE).alias(
            "avg_recovery_rate_pct_per_min"
        ),
    )


def _mean_minutes(minutes: str) -> Column:
    """Average the ``minutes`` column by summing whole seconds, so floating-point error cannot break ties."""
    return F.sum(rint(col(minutes) * MINUTE)) / nullif(count(minutes) * MINUTE, lit(0))


def recovery_summary(recovery: DataFrame) -> DataFrame:
    """Average recovery metrics per session type, over sessions that reached 50% recovery."""
    return (
        recovery.filter(col("time_to_50pct_recovery_min").isNotNull())
        .groupBy("session_type")
        .agg(
            count_distinct("subject_id").alias("subjects"),
            F.round(avg("peak_hr"), 1).alias("avg_peak_hr"),
            F.round(_mean_minutes("time_to_50pct_recovery_min"), 1).alias(
                "avg_time_to_50pct_min"
            ),
            F.round(_mean_minutes("time_to_75pct_recovery_min"), 1).alias(
                "avg_time_to_75pct_min"
            ),
            F.round(avg("avg_recovery_rate_pct_per_min"), 2).alias("avg_recovery_rate"),
        )
    )


def _avg_half_recovery_times(recovery: DataFrame, output_col: str) -> DataFrame:
    return recovery.groupBy("subject_id").agg(
        _mean_minutes("time_to_50pct_recovery_min").alias(output_col)
    )


def fastest_recoverers(recovery: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` subjects with the shortest mean time to 50% recovery. Those who never reach it sort last."""
    avg_times = _avg_half_recovery_times(recovery, "avg_recovery")
    return avg_times.orderBy(asc_nulls_last("avg_recovery"), "subject_id").limit(top)


def slow_recoverers(recovery: DataFrame, minutes: float = 10) -> DataFrame:
    """Return subjects whose mean time to 50% recovery exceeds ``minutes``."""
    return _avg_half_recovery_times(recovery, "avg_time_to_50pct_min").filter(
        col("avg_time_to_50pct_min") > minutes
    )


def recovery_alerts(
    recovery: DataFrame, min_rate: float = 5, max_minutes: float = 15
) -> DataFrame:
    """Return sessions that warrant rest: recovery rate below ``min_rate`` or time to 75% above ``max_minutes``."""
    rate = col("avg_recovery_rate_pct_per_min")
    minutes = col("time_to_75pct_recovery_min")
    return recovery.filter((rate < min_rate) | (minutes > max_minutes)).select(
        *SESSION_KEY, rate, minutes
    )
