"""Queries, profiling and data quality checks on the measurements fact table."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseloom.domain import STRESS, TIMESTAMP
from pulseloom.jobs.rebuild import create_quality_view
from pulseloom.jobs.refresh import refresh_daily_summaries
from pulseloom.operators import outliers, profiling, quality, timeseries
from pulseloom.queries import AS_OF
from pulseloom.sources.inputs import read_table, sql_identifier
from pulseloom.warehouse import Warehouse

YEAR_START = datetime(AS_OF.year, 1, 1, tzinfo=UTC)

# Loaned wristbands all record under this account.
SHARED_ACCOUNT_ID = "S01"


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def measurement_count(
    spark: SparkSession,
    data_dir: str,
    subject_id: str = SHARED_ACCOUNT_ID,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count one subject's measurements, overall and in the last seven days."""
    return timeseries.measurement_count(
        _read_measurements(spark, data_dir), subject_id, as_of
    )


def slice_measurements(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = YEAR_START,
    subject_id: str | None = SHARED_ACCOUNT_ID,
    session_type: str | None = STRESS,
    signal_type: str | None = "HR",
    columns: Sequence[str] | None = ("subject_id", TIMESTAMP, "signal_type", "value"),
    limit: int | None = None,
) -> DataFrame:
    """Filter measurements by time, subject, session type and signal. Pass None to disable a filter."""
    measurements_df = _read_measurements(spark, data_dir)
    return timeseries.slice_measurements(
        measurements_df, start, subject_id, session_type, signal_type, columns, limit
    )


def latest_measurements(
    spark: SparkSession, data_dir: str, start: datetime = YEAR_START
) -> DataFrame:
    """Return the 100 most recent measurements."""
    return timeseries.latest_measurements(_read_measurements(spark, data_dir), start)


def distinct_subjects(
    spark: SparkSession, data_dir: str, start: datetime = YEAR_START
) -> DataFrame:
    """Return the exact distinct count of subjects measured since ``start``."""
    return timeseries.distinct_subjects(_read_measurements(spark, data_dir), start)


def approx_distinct_subjects(
    spark: SparkSession, data_dir: str, start: datetime = YEAR_START
) -> DataFrame:
    """Return a cheaper, approximate distinct count of subjects measured since ``start``."""
    return timeseries.approx_distinct_subjects(
        _read_measurements(spark, data_dir), start
    )


def daily_summaries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Persist counts and mean values per day, subject, session type and signal for the last 90 days."""
    return refresh_daily_summaries(
        Warehouse(spark, warehouse_dir), _read_measurements(spark, data_dir), as_of
    )


def join_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join heart rate and skin conductance (EDA) samples on session and timestamp."""
    return timeseries.join_signals(_read_measurements(spark, data_dir))


def pivot_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Pivot heart rate and EDA into columns per session and timestamp for the last seven days."""
    recent_df = timeseries.filter_since(
        _read_measurements(spark, data_dir), as_of - timedelta(days=7)
    )
    return timeseries.pivot_signals(recent_df, ["HR", "EDA"])


def population_minute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean EDA, heart rate and temperature per clock minute across all subjects."""
    return timeseries.population_minute_signals(_read_measurements(spark, data_dir))


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of values per session and signal."""
    return profiling.signal_histogram(_read_measurements(spark, data_dir))


def signal_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten seconds of each pulse wave series and the first five minutes of every other series."""
    return profiling.signal_head(_read_measurements(spark, data_dir))


def approx_signal_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles per signal and session type."""
    return profiling.approx_signal_quartiles(_read_measurements(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measurements more than three standard deviations from their signal's overall mean."""
    return outliers.flag_outliers(_read_measurements(spark, data_dir))


def clipped_signal_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits per signal by iterating three-sigma clipping until it converges."""
    return outliers.clipped_signal_limits(_read_measurements(spark, data_dir))


def data_quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or replace the view of data volume, nulls, outliers and completeness per series, and return it."""
    return create_quality_view(
        Warehouse(spark, warehouse_dir), sql_identifier(spark, data_dir, "measurements")
    )


def load_verification(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count subjects and measurements per session type over the last 30 days."""
    return quality.load_verification(_read_measurements(spark, data_dir), as_of)


def signal_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside their signal's normal range, per session and signal."""
    return quality.signal_range_check(_read_measurements(spark, data_dir))


def protocol_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per signal, whether the second protocol version has better data quality than the first."""
    return quality.protocol_data_quality(_read_measurements(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps longer than one minute in which a series has no value."""
    return quality.signal_gaps(_read_measurements(spark, data_dir))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with both dimensions to find partially loaded, empty, duplicate and orphaned sessions."""
    subjects_df, sessions_df = (
        read_table(spark, data_dir, name) for name in ("dim_subjects", "dim_sessions")
    )
    return quality.reconcile_loads(
        _read_measurements(spark, data_dir), subjects_df, sessions_df
    )
