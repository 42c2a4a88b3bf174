"""Exploratory signal profiling: histograms, quartiles and series previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pulseloom.domain import SERIES_KEY, TIMESTAMP
from pulseloom.functions.time import MINUTE, seconds_between
from pulseloom.operators.timeseries import filter_since
from pulseloom.plans.skew import join_lookup


def signal_histogram(measurements: DataFrame, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over each series' own value range, including empty bins.

    All samples of a constant series go in the middle bin.
    """
    non_null_samples = measurements.filter(col("value").isNotNull())
    value_ranges = non_null_samples.groupBy(*SERIES_KEY).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )
    bin_index = floor(
        try_divide(bins * (col("value") - col("low")), col("high") - col("low"))
    )
    bin_stats = (
        join_lookup(
            non_null_samples, value_ranges, SERIES_KEY, TIMESTAMP, weight="rows"
        )
        .groupBy(
            *SERIES_KEY,
            least(coalesce(bin_index, lit(bins // 2)), lit(bins - 1)).alias("bin"),
        )
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("total"),
        )
    )
    series_stats = bin_stats.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct("bin", "samples"))).alias("counts"),
        F.min("low").alias("series_min"),
        F.max("high").alias("series_max"),
        (F.sum("total") / F.sum("samples")).alias("series_mean"),
    )
    return series_stats.withColumn(
        "bin", explode(sequence(lit(0).cast("long"), lit(bins - 1)))
    ).select(
        *SERIES_KEY,
        "bin",
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("sample_count"),
        "series_min",
        "series_max",
        "series_mean",
    )


def signal_head(
    measurements: DataFrame, bvp_seconds: float = 10, other_seconds: float = 5 * MINUTE
) -> DataFrame:
    """Return the first ``bvp_seconds`` of each densely sampled BVP series and the first ``other_seconds`` of the rest."""
    start_times = measurements.groupBy(*SERIES_KEY).agg(
        F.min(TIMESTAMP).alias("series_start"), count("*").alias("rows")
    )
    preview_seconds = when(col("signal_type") == "BVP", bvp_seconds).otherwise(
        other_seconds
    )
    elapsed = seconds_between("series_start", TIMESTAMP)
    return (
        join_lookup(measurements, start_times, SERIES_KEY, TIMESTAMP, weight="rows")
        .filter(elapsed < preview_seconds)
        .select(*SERIES_KEY, TIMESTAMP, "value", elapsed.alias("seconds_from_start"))
    )


def approx_signal_quartiles(
    measurements: DataFrame, accuracy: int = 4_000
) -> DataFrame:
    """Compute approximate quartiles per session type and signal using a mergeable sketch.

    The relative rank error is at most ``1 / accuracy``.
    """
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        filter_since(measurements)
        .filter(col("value").isNotNull())
        .groupBy("session_type", "signal_type")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
            F.max("value").alias("max_value"),
        )
    )
