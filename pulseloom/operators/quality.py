"""Data quality checks on the fact table: completeness, value ranges, gaps and referential integrity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from pulseloom.domain import (
    EARLIEST_VALID_TIME,
    NOMINAL_RATES_HZ,
    SERIES_KEY,
    SIGNALS,
    TIMESTAMP,
)
from pulseloom.functions.numeric import percentage, percentage_of_rows
from pulseloom.functions.rules import first_match, map_lookup, protocol_version
from pulseloom.functions.time import MINUTE, floor_time, seconds_between
from pulseloom.operators.outliers import OUTLIER_DEVIATIONS
from pulseloom.operators.timeseries import filter_since, filter_valid_samples
from pulseloom.plans.bulk import aggregate_by_member
from pulseloom.plans.skew import with_lag_and_lead

_SIGNALS_WITH_RANGE = [
    signal for signal in SIGNALS if signal.normal_range_min is not None
]

# Written in Spark SQL because the warehouse also registers the report as a catalog view, which requires SQL text.
# Only the statistics of the most frequent signals are broadcast. Each remaining signal has a tiny share of the rows,
# so it is pre-aggregated by value and gets its statistics in a second join. In that join, all other rows use a
# non-matching key derived from the subject ID to avoid skew.
_QUALITY_REPORT_SQL = """
WITH valid AS (
    SELECT * FROM {fact} WHERE {is_valid}
), overall AS (
    SELECT signal_type AS signal, named_struct(
        'size', count(*), 'mean', avg(value), 'reach', if(min(value) < max(value), {deviations} * std(value), NULL)
    ) AS usual
    FROM valid
    WHERE signal_type IS NOT NULL
    GROUP BY signal_type
), frequent AS (
    SELECT * FROM overall ORDER BY usual.size DESC, signal LIMIT {max_broadcast_signals}
), days AS (
    SELECT /*+ BROADCAST(frequent) */ subject_id, session_type, signal_type,
        floor(unix_seconds(measurement_timestamp) / 86400) AS day,
        if(signal IS NULL, value, NULL) AS rare_value,
        count(*) AS samples,
        count(value) AS readings,
        min(measurement_timestamp) AS earliest,
        max(measurement_timestamp) AS latest,
        sum(value) AS total,
        var_pop(value) * count(value) AS squares,
        min(value) AS least,
        max(value) AS greatest,
        count_if(abs(value - usual.mean) > usual.reach) AS outliers
    FROM valid LEFT JOIN frequent ON signal_type = signal
    GROUP BY ALL
), judged AS (
    SELECT days.*,
        if(abs(rare_value - usual.mean) > usual.reach, samples, outliers) AS all_outliers,
        try_divide(sum(total) OVER series, sum(readings) OVER series) AS series_mean
    FROM days LEFT JOIN overall ON if(rare_value IS NULL, '-' || subject_id, '+' || signal_type) = '+' || signal
    WINDOW series AS (PARTITION BY subject_id, session_type, signal_type)
), series AS (
    SELECT subject_id, session_type, signal_type,
        sum(samples) AS total_measurements,
        count(DISTINCT day) AS days_recorded,
        min(earliest) AS first_measurement,
        max(latest) AS last_measurement,
        max(series_mean) AS avg_value,
        if(sum(readings) > 1, int(min(least) < max(greatest)) * sqrt(
            sum(squares + readings * pow(try_divide(total, readings) - series_mean, 2)) / (sum(readings) - 1)
        ), NULL) AS stddev_value,
        min(least) AS min_value,
        max(greatest) AS max_value,
        sum(samples - readings) AS null_count,
        sum(all_outliers) AS outlier_count
    FROM judged
    GROUP BY subject_id, session_type, signal_type
), timed AS (
    SELECT *,
        (unix_micros(last_measurement) - unix_micros(first_measurement)) DIV 1000000 AS span,
        CASE signal_type {rates} END AS rate
    FROM series
)
SELECT subject_id, session_type, signal_type, total_measurements, days_recorded,
    first_measurement, last_measurement, span / 60 AS duration_minutes,
    avg_value, stddev_value, min_value, max_value, null_count, outlier_count,
    round(100D * outlier_count / total_measurements, 2) AS outlier_percentage,
    round(100D * null_count / total_measurements, 2) AS null_percentage,
    span * rate AS expected_sample_count,
    round(try_divide(100D * total_measurements, span * rate), 2) AS data_completeness_pct
FROM timed
"""


def quality_report_sql(
    measurements: DataFrame, table_name: str, max_broadcast_signals: int = 10_000
) -> str:
    """Build the quality report query for ``table_name``, which holds ``measurements`` and is scanned twice."""
    valid_predicate = f"{TIMESTAMP} >= TIMESTAMP '{EARLIEST_VALID_TIME.isoformat()}'"
    if "measurement_date" in measurements.columns:
        valid_predicate += (
            f" AND measurement_date >= DATE '{EARLIEST_VALID_TIME.date()}'"
        )
    return _QUALITY_REPORT_SQL.format(
        fact=table_name,
        is_valid=valid_predicate,
        max_broadcast_signals=max_broadcast_signals,
        deviations=OUTLIER_DEVIATIONS,
        rates=" ".join(
            f"WHEN '{signal}' THEN {rate}D" for signal, rate in NOMINAL_RATES_HZ.items()
        ),
    )


def data_quality_report(measurements: DataFrame) -> DataFrame:
    """Report row counts, time span, statistics, nulls, outliers and completeness per subject, session type and signal."""
    return measurements.sparkSession.sql(
        quality_report_sql(measurements, "{fact}"), fact=measurements
    )


def load_verification(
    measurements: DataFrame, as_of: datetime, lookback_days: int = 30
) -> DataFrame:
    """Count distinct subjects and rows per session type, starting ``lookback_days`` before ``as_of``."""
    return (
        filter_since(measurements, as_of - timedelta(days=lookback_days))
        .groupBy("session_type")
        .agg(
            count_distinct("subject_id").alias("subjects"),
            count("*").alias("measurements"),
        )
    )


def _is_below_range() -> Column:
    return col("value") < map_lookup(
        "signal_type", {s.signal_type: s.normal_range_min for s in _SIGNALS_WITH_RANGE}
    )


def _is_above_range() -> Column:
    return col("value") > map_lookup(
        "signal_type", {s.signal_type: s.normal_range_max for s in _SIGNALS_WITH_RANGE}
    )


def signal_range_check(measurements: DataFrame) -> DataFrame:
    """Count values below and above the normal range per session and signal, for signals that define a range."""
    out_of_range_count = col("below_count") + col("above_count")
    return (
        filter_valid_samples(
            measurements, *(signal.signal_type for signal in _SIGNALS_WITH_RANGE)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("value").alias("value_count"),
            count_if(_is_below_range()).alias("below_count"),
            count_if(_is_above_range()).alias("above_count"),
        )
        .withColumn("out_of_range_pct", percentage(out_of_range_count, "value_count"))
    )


def protocol_data_quality(measurements: DataFrame) -> DataFrame:
    """Compute null, out-of-range and constant-series percentages per protocol version and signal.

    Series are weighted equally so that one high-volume account does not dominate its protocol's results.
    """
    series_stats = (
        filter_since(measurements)
        .groupBy(protocol_version().alias("protocol_version"), *SERIES_KEY)
        .agg(
            percentage_of_rows(col("value").isNull()).alias("nulls"),
            avg((_is_below_range() | _is_above_range()).cast("int") * 100).alias(
                "outside"
            ),
            (F.min("value") == F.max("value")).alias("flat"),
        )
    )
    return series_stats.groupBy("protocol_version", "signal_type").agg(
        count("*").alias("series"),
        avg("nulls").alias("avg_null_pct"),
        avg("outside").alias("avg_out_of_range_pct"),
        percentage_of_rows(col("flat")).alias("flat_series_pct"),
    )


def signal_gaps(measurements: DataFrame, min_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive values of a series, e.g. when a wristband slips.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are compared.
    """
    time_buckets = (
        filter_since(measurements)
        .filter(col("value").isNotNull())
        .groupBy(*SERIES_KEY, floor_time(TIMESTAMP, min_seconds).alias("period"))
        .agg(F.min(TIMESTAMP).alias("first"), F.max(TIMESTAMP).alias("last"))
    )
    return (
        with_lag_and_lead(time_buckets, SERIES_KEY, ["first", "last"])
        .select(
            *SERIES_KEY,
            col("previous.last").alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > min_seconds)
    )


def reconcile_loads(
    measurements: DataFrame, subjects: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Reconcile fact and dimension tables by session ID, flagging unregistered, empty, duplicated or orphaned sessions."""
    non_null_count = count("value")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min("value") < F.max("value"))
    )
    id_counts = aggregate_by_member(
        measurements,
        "session_id",
        "measurement_id",
        count("*").alias("copies"),
        has_conflict.alias("conflicting"),
    )
    session_subjects = measurements.select("session_id", "subject_id").union(
        sessions.select("session_id", "subject_id")
    )
    orphans = session_subjects.distinct().join(subjects, "subject_id", "left_anti")
    combined_checks = (
        id_counts.drop("measurement_id")
        .unionByName(
            sessions.select("session_id", lit(True).alias("registered")),
            allowMissingColumns=True,
        )
        .unionByName(
            orphans.select("session_id", lit(True).alias("orphaned")),
            allowMissingColumns=True,
        )
    )
    status_rules = [
        (col("fact_rows") == 0, "NO_DATA"),
        (col("register_rows") == 0, "UNREGISTERED"),
        (col("fact_rows") > col("distinct_ids"), "REPEATED"),
    ]
    return (
        combined_checks.groupBy("session_id")
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("fact_rows"),
            count("copies").alias("distinct_ids"),
            count_if("conflicting").alias("conflicting_ids"),
            count("registered").alias("register_rows"),
            (count("orphaned") > 0).alias("unknown_subject"),
        )
        .withColumn("status", first_match(status_rules, "OK"))
    )
