"""Filtering, aggregation and signal alignment for the measurement fact table."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from pulseloom.domain import EARLIEST_VALID_TIME, SERIES_KEY, TIMESTAMP
from pulseloom.functions.rules import signal_value
from pulseloom.functions.time import MINUTE, floor_time, utc_date

SAMPLE_COLUMNS = (
    "measurement_id",
    "subject_id",
    "session_id",
    TIMESTAMP,
    "signal_type",
    "value",
    "session_type",
    "data_quality_flag",
)
DAILY_KEY = ("measurement_date", "subject_id", "session_type", "signal_type")


def filter_since(
    measurements: DataFrame, start: datetime = EARLIEST_VALID_TIME
) -> DataFrame:
    """Return rows at or after ``start``, pruning earlier partitions if the table is partitioned by date."""
    if "measurement_date" in measurements.columns:
        measurements = measurements.filter(
            col("measurement_date") >= start.astimezone(UTC).date()
        )
    return measurements.filter(col(TIMESTAMP) >= start)


def filter_valid_samples(measurements: DataFrame, *signal_types: str) -> DataFrame:
    """Return rows of the given signal types, excluding invalid timestamps caused by a clock reset."""
    return filter_since(measurements).filter(col("signal_type").isin(*signal_types))


def with_measurement_date(measurements: DataFrame) -> DataFrame:
    """Add the UTC ``measurement_date`` if missing. A stored fact table already has it as its partition column."""
    if "measurement_date" in measurements.columns:
        return measurements
    return measurements.withColumn("measurement_date", utc_date(TIMESTAMP))


def measurement_count(
    measurements: DataFrame, subject_id: str, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count a subject's measurements, both in total and since ``as_of`` minus ``days``."""
    return measurements.filter(col("subject_id") == subject_id).agg(
        lit(subject_id).alias("subject_id"),
        count("*").alias("total_count"),
        count_if(col(TIMESTAMP) >= as_of - timedelta(days=days)).alias("recent_count"),
    )


def slice_measurements(
    measurements: DataFrame,
    start: datetime | None = None,
    subject_id: str | None = None,
    session_type: str | None = None,
    signal_type: str | None = None,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter measurements by start time, subject, session type and signal type. Filters set to None are skipped."""
    df = measurements if start is None else filter_since(measurements, start)
    filters = {
        "subject_id": subject_id,
        "session_type": session_type,
        "signal_type": signal_type,
    }
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    df = df.select(*(columns or SAMPLE_COLUMNS))
    return df if limit is None else df.limit(limit)


def latest_measurements(
    measurements: DataFrame, start: datetime, limit: int = 100
) -> DataFrame:
    """Return the latest rows since ``start``. The other columns break ties, so the result is deterministic."""
    tiebreakers = [asc_nulls_last(name) for name in SAMPLE_COLUMNS if name != TIMESTAMP]
    return (
        filter_since(measurements, start)
        .select(*SAMPLE_COLUMNS)
        .orderBy(desc(TIMESTAMP), *tiebreakers)
        .limit(limit)
    )


def distinct_subjects(measurements: DataFrame, start: datetime) -> DataFrame:
    """Return the exact count of distinct subjects measured since ``start``."""
    return filter_since(measurements, start).agg(
        count_distinct("subject_id").alias("subjects")
    )


def approx_distinct_subjects(measurements: DataFrame, start: datetime) -> DataFrame:
    """Estimate the distinct subject count since ``start`` with a fixed-size theta sketch (0.4% standard error).

    Unlike HyperLogLog's running estimate, the result does not depend on row order. IDs are hashed first
    because the sketch ignores empty strings.
    """
    sketch = theta_sketch_agg(xxhash64("subject_id"), 16)
    return filter_since(measurements, start).agg(
        theta_sketch_estimate(sketch).alias("approx_subjects")
    )


def daily_summaries(
    measurements: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Return daily row counts and mean values per subject, session type and signal since ``as_of`` minus ``days``."""
    recent = with_measurement_date(
        filter_since(measurements, as_of - timedelta(days=days))
    )
    return recent.groupBy(*DAILY_KEY).agg(
        count("*").alias("measurement_count"), avg("value").alias("avg_value")
    )


def join_signals(
    measurements: DataFrame, left: str = "HR", right: str = "EDA"
) -> DataFrame:
    """Inner join the samples of two signals on session and timestamp, dropping unmatched samples."""

    def select_signal(signal_type: str, *columns: str) -> DataFrame:
        samples = measurements.filter(col("signal_type") == signal_type)
        return samples.select(
            *columns, "session_id", TIMESTAMP, col("value").alias(signal_type.lower())
        )

    # Both sides scale with the fact table, so never broadcast. The timestamp key avoids skew from large sessions.
    joined = select_signal(left, "subject_id").join(
        select_signal(right).hint("merge"), [TIMESTAMP, "session_id"]
    )
    return joined.select(
        "subject_id", "session_id", TIMESTAMP, left.lower(), right.lower()
    )


def pivot_signals(
    measurements: DataFrame,
    signal_types: Sequence[str],
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Pivot signals into lowercase columns, taking the maximum value per key and timestamp."""
    return (
        measurements.filter(col("signal_type").isin(*signal_types))
        .groupBy(*keys, TIMESTAMP)
        .agg(
            *(
                F.max(signal_value(signal)).alias(signal.lower())
                for signal in signal_types
            )
        )
    )


def population_minute_signals(measurements: DataFrame) -> DataFrame:
    """Average skin conductance, heart rate and temperature across all subjects in one-minute windows."""
    return measurements.groupBy(floor_time(TIMESTAMP, MINUTE).alias("time_window")).agg(
        *(
            avg(signal_value(signal)).alias(f"avg_{signal.lower()}")
            for signal in ("EDA", "HR", "TEMP")
        )
    )


def series_overview(measurements: DataFrame) -> DataFrame:
    """Return the row count, null count, time range and mean value per series (one signal in one session)."""
    return measurements.groupBy(*SERIES_KEY).agg(
        count("*").alias("row_count"),
        count_if(col("value").isNull()).alias("null_count"),
        F.min(TIMESTAMP).alias("first_measurement"),
        F.max(TIMESTAMP).alias("last_measurement"),
        avg("value").alias("avg_value"),
    )


def latest_versions(measurements: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``measurement_id``, keeping the most recently loaded row. The other columns break ties.

    Spark keeps only the top-ranked row per ID in each task before the shuffle, so duplicates add little cost.
    The ``within`` columns extend the deduplication key; input already partitioned by them needs no shuffle.
    """
    tiebreakers = (
        "value",
        TIMESTAMP,
        "subject_id",
        "session_id",
        "signal_type",
        "session_type",
        "data_quality_flag",
    )
    sort_order = [desc_nulls_last(name) for name in ("loaded_at", *tiebreakers)]
    row_number = F.row_number().over(
        Window.partitionBy("measurement_id", *within).orderBy(*sort_order)
    )
    return (
        measurements.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )
