"""Heart rate variability (HRV) metrics computed from inter-beat intervals (IBI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lead,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from pulseloom.domain import EXERCISE_TYPES, SESSION_KEY, TIMESTAMP
from pulseloom.functions.numeric import percentage
from pulseloom.functions.rules import bucketize
from pulseloom.functions.time import MINUTE, floor_time
from pulseloom.operators.timeseries import filter_valid_samples
from pulseloom.plans.skew import with_lag_and_lead

BEAT_SERIES_KEY = ("subject_id", "session_id")
MILLISECONDS_PER_UNIT = {"s": 1000, "ms": 1}
VALID_IBI_RANGE_MS = (300, 2000)
PNN50_THRESHOLD_MS = 50
MIN_BEATS = 5

# Upper bound of each label in milliseconds: SDNN for HRV categories, RMSSD for recovery statuses.
HRV_CATEGORIES = {"VERY_LOW_HRV": 20, "LOW_HRV": 50, "NORMAL_HRV": 100}
RECOVERY_STATUSES = {"POOR_RECOVERY": 15, "MODERATE_RECOVERY": 30}


def filter_valid_beats(
    measurements: DataFrame, ibi_unit: str = "s", keep: Sequence[str] = ()
) -> DataFrame:
    """Return beats with a physiologically plausible ``ibi_ms``.

    ``ibi_unit`` is the unit of the input values, and ``keep`` lists extra columns to retain.
    """
    ibi_ms = col("value") * MILLISECONDS_PER_UNIT[ibi_unit]
    return (
        filter_valid_samples(measurements, "IBI")
        .select(*SESSION_KEY, TIMESTAMP, ibi_ms.alias("ibi_ms"), *keep)
        .filter(col("ibi_ms").between(*VALID_IBI_RANGE_MS))
    )


def beat_pairs(beats: DataFrame) -> DataFrame:
    """Add the previous beat's interval, regardless of the time gap, and drop the first beat of each session."""
    return (
        with_lag_and_lead(beats, BEAT_SERIES_KEY, [TIMESTAMP, "ibi_ms"])
        .filter(col("previous").isNotNull())
        .select(*beats.columns, col("previous.ibi_ms").alias("prev_ibi_ms"))
    )


def _successive_difference() -> Column:
    return col("ibi_ms") - col("prev_ibi_ms")


def hrv_aggregates() -> list[Column]:
    """Return the ``beat_count``, ``sdnn``, ``rmssd`` and ``pnn50`` aggregates for any grouping of beat pairs."""
    return [
        count("ibi_ms").alias("beat_count"),
        stddev_samp("ibi_ms").alias("sdnn"),
        sqrt(avg(_successive_difference() * _successive_difference())).alias("rmssd"),
        percentage(
            count_if(F.abs(_successive_difference()) > PNN50_THRESHOLD_MS),
            count("ibi_ms"),
        ).alias("pnn50"),
    ]


def _window_partial_aggregates(beats: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate each time window independently: its internal successive differences, its first and last
    IBI, and its IBI statistics both with and without the first beat."""
    ibi_ms = col("ibi_ms")
    is_first_beat = col("prev_ibi_ms").isNull()

    def build_stats_struct(values: Column) -> Column:
        agg_funcs = {
            "count": count,
            "deviation": stddev_samp,
            "mean": avg,
            "min": F.min,
            "max": F.max,
        }
        return struct(
            *(agg_func(values).alias(name) for name, agg_func in agg_funcs.items())
        )

    window_spec = Window.partitionBy("window_start", *BEAT_SERIES_KEY).orderBy(
        TIMESTAMP, "ibi_ms"
    )
    lag_lead_cols = {
        "prev_ibi_ms": lag(ibi_ms).over(window_spec),
        "closes": lead(ibi_ms).over(window_spec).isNull(),
    }
    return (
        beats.withColumn("window_start", floor_time(TIMESTAMP, window_seconds))
        .withColumns(lag_lead_cols)
        .groupBy(*SESSION_KEY, "window_start")
        .agg(
            build_stats_struct(ibi_ms).alias("with_opening"),
            build_stats_struct(when(~is_first_beat, ibi_ms)).alias("without_opening"),
            F.sum(
                when(is_first_beat, 0.0).otherwise(
                    _successive_difference() * _successive_difference()
                )
            ).alias("squared_steps"),
            count_if(F.abs(_successive_difference()) > PNN50_THRESHOLD_MS).alias(
                "large_steps"
            ),
            F.max(when(is_first_beat, ibi_ms)).alias("opening_ms"),
            F.max(when(col("closes"), ibi_ms)).alias("closing_ms"),
        )
    )


def hrv_windows(
    beats: DataFrame, minutes: int = 1, min_beats: int = MIN_BEATS
) -> DataFrame:
    """Compute the ``hrv_aggregates`` metrics and IBI statistics per window with at least ``min_beats`` beat pairs.

    Beats are sorted only within their window. The successive difference across each window boundary is added
    after aggregation, when a session has just one row per window regardless of its beat count.
    """
    preceding_windows = (
        Window.partitionBy(*BEAT_SERIES_KEY)
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_diff = col("opening_ms") - last("closing_ms", ignorenulls=True).over(
        preceding_windows
    )
    ibi_stats = when(col("entry").isNull(), col("without_opening")).otherwise(
        col("with_opening")
    )
    diff_or_zero = coalesce("entry", lit(0.0))
    beat_count = col("beats.count")
    return (
        _window_partial_aggregates(beats, minutes * MINUTE)
        .withColumn("entry", boundary_diff)
        .withColumn("beats", ibi_stats)
        .filter(beat_count >= min_beats)
        .select(
            *SESSION_KEY,
            "window_start",
            beat_count.alias("beat_count"),
            col("beats.deviation").alias("sdnn"),
            sqrt(
                try_divide(
                    col("squared_steps") + diff_or_zero * diff_or_zero, beat_count
                )
            ).alias("rmssd"),
            percentage(
                col("large_steps")
                + (F.abs(diff_or_zero) > PNN50_THRESHOLD_MS).cast("int"),
                beat_count,
            ).alias("pnn50"),
            col("beats.mean").alias("mean_ibi_ms"),
            (60_000 / col("beats.mean")).alias("avg_hr_bpm"),
            col("beats.min").alias("min_ibi_ms"),
            col("beats.max").alias("max_ibi_ms"),
        )
    )


def with_hrv_labels(windows: DataFrame) -> DataFrame:
    """Add ``hrv_category`` based on SDNN and ``recovery_status`` based on RMSSD."""
    return windows.withColumns(
        {
            "hrv_category": bucketize(col("sdnn"), HRV_CATEGORIES, "HIGH_HRV"),
            "recovery_status": bucketize(
                col("rmssd"), RECOVERY_STATUSES, "GOOD_RECOVERY"
            ),
        }
    )


def hrv_metrics(measurements: DataFrame, ibi_unit: str = "s") -> DataFrame:
    """Compute labelled HRV metrics per session and one-minute tumbling window."""
    return with_hrv_labels(hrv_windows(filter_valid_beats(measurements, ibi_unit)))


def is_well_recovered() -> Column:
    """Return a predicate matching windows labelled as good recovery."""
    return col("recovery_status") == "GOOD_RECOVERY"


def has_low_hrv() -> Column:
    """Return a predicate matching windows in the two lowest HRV categories."""
    return col("hrv_category").isin("VERY_LOW_HRV", "LOW_HRV")


def exercise_hrv_breakdown(hrv: DataFrame) -> DataFrame:
    """Compute mean RMSSD during exercise per subject, HRV category and recovery status, in descending order."""
    return (
        hrv.filter(col("session_type").isin(*EXERCISE_TYPES))
        .groupBy("subject_id", "hrv_category", "recovery_status")
        .agg(avg("rmssd").alias("avg_rmssd"))
        .orderBy(desc("avg_rmssd"))
    )
