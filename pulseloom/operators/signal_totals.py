"""Single-pass aggregation of the fact table, shared by stress scores, zone summaries and session heart rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from pulseloom.domain import SESSION_KEY
from pulseloom.functions.numeric import (
    stddev_from_squared_deviations,
    percentage,
    pooled_sum_squared_deviations,
)
from pulseloom.functions.rules import age_predicted_max_hr, signal_value
from pulseloom.functions.time import MINUTE
from pulseloom.operators.minute_totals import merged_totals, totals_of_samples
from pulseloom.operators.stress import MINUTE_KEY, minute_samples
from pulseloom.operators.zones import (
    TOP_ZONE,
    TRAINING_ZONES,
    is_exercise_sample,
    training_zone,
)
from pulseloom.plans.sizing import is_broadcastable
from pulseloom.plans.skew import join_lookup

_ZONES = (*TRAINING_ZONES, TOP_ZONE)


def _zone_aggregates(seconds: Column) -> list[Column]:
    seconds_by_zone = {zone: when(col("zone") == zone, seconds) for zone in _ZONES}
    return [
        *(
            F.sum(duration).alias(f"{zone}_seconds")
            for zone, duration in seconds_by_zone.items()
        ),
        *(
            F.sum(duration * col("current_hr")).alias(f"{zone}_hr_sum")
            for zone, duration in seconds_by_zone.items()
        ),
    ]


def signal_totals(measurements: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute mergeable totals, max heart rate, and per-zone time and heart rate sums for each session and minute.

    If the subject lookup is too large to broadcast, samples are pre-aggregated by minute and exercise
    heart rate to avoid shuffling the other signals' samples for the join.
    """
    max_hr_lookup = subjects.select(
        "subject_id",
        age_predicted_max_hr().alias("estimated_max_hr"),
        lit(True).alias("known"),
    )
    df = minute_samples(measurements).withColumns(
        {
            "current_hr": when(is_exercise_sample(), col("value")),
            "max_hr": signal_value("HR"),
        }
    )
    max_hr = F.max("max_hr").alias("max_hr")
    agg_exprs = totals_of_samples()
    seconds = lit(1)
    if not is_broadcastable(max_hr_lookup):
        df = df.groupBy(*MINUTE_KEY, "current_hr").agg(max_hr, *agg_exprs)
        agg_exprs = merged_totals()
        seconds = col("hr_count")
    return (
        join_lookup(df, max_hr_lookup, ["subject_id"], "time_window", "left")
        .withColumn(
            "zone", when(col("known") & col("current_hr").isNotNull(), training_zone())
        )
        .groupBy(*MINUTE_KEY, "estimated_max_hr")
        .agg(max_hr, *agg_exprs, *_zone_aggregates(seconds))
    )


def zone_summary(totals: DataFrame) -> DataFrame:
    """Compute the equivalent of ``zones.session_zone_summary`` from pre-aggregated ``signal_totals``."""
    zone_structs = (
        struct(
            lit(zone).alias("training_zone"),
            lit(points).alias("points"),
            F.sum(f"{zone}_seconds").alias("seconds"),
            F.sum(f"{zone}_hr_sum").alias("hr_sum"),
        )
        for points, zone in enumerate(_ZONES, start=1)
    )
    seconds = col("seconds")
    return (
        totals.groupBy(*SESSION_KEY, "estimated_max_hr")
        .agg(array(*zone_structs).alias("zones"))
        .select(*SESSION_KEY, "estimated_max_hr", inline("zones"))
        .filter(seconds > 0)
        .select(
            *SESSION_KEY,
            "training_zone",
            seconds.alias("seconds_in_zone"),
            F.round(seconds / MINUTE, 2).alias("minutes_in_zone"),
            (seconds * col("points") / MINUTE).alias("total_effort_points"),
            (col("hr_sum") / seconds).alias("avg_hr_in_zone"),
            percentage(col("hr_sum") / seconds, "estimated_max_hr").alias(
                "avg_hr_pct_in_zone"
            ),
        )
    )


def session_heart_rate(totals: DataFrame) -> DataFrame:
    """Compute the equivalent of ``performance.session_heart_rate`` from pre-aggregated ``signal_totals``."""
    sessions = totals.groupBy(*SESSION_KEY).agg(
        try_divide(F.sum("hr_sum"), F.sum("hr_count")).alias("avg_hr"),
        F.max("max_hr").alias("max_hr"),
        F.sum("hr_count").alias("count"),
        pooled_sum_squared_deviations("hr_count", "hr_sum", "hr_squares").alias(
            "squares"
        ),
    )
    return sessions.withColumn(
        "hr_variability", stddev_from_squared_deviations("count", "squares")
    ).drop("count", "squares")
