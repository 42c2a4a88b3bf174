"""Stress alerts built from runs of consecutive stressed minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from pulseloom.domain import SESSION_KEY
from pulseloom.functions.time import DAY, MINUTE, add_seconds, floor_time, utc_date
from pulseloom.operators.stress import is_stressed


def _merge_adjacent_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge contiguous runs within each session and ``group_key``.

    Uses the gaps-and-islands technique: end time minus cumulative stressed time is constant across contiguous runs.
    """
    keys = (*SESSION_KEY, "group")
    cumulative_minutes = F.sum("stressed_minutes").over(
        Window.partitionBy(*keys).orderBy("alert_start")
    )
    return (
        runs.withColumn("group", group_key)
        .withColumn("stretch", unix_seconds("alert_end") - cumulative_minutes * MINUTE)
        .groupBy(*keys, "stretch")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("alert_end").alias("alert_end"),
            F.sum("stressed_minutes").alias("stressed_minutes"),
            F.max("peak_stress_index").alias("peak_stress_index"),
        )
        .drop("group", "stretch")
    )


def stress_alerts(stress: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stressed minutes in a session. A calm or missing minute ends a run.

    Runs are first computed per day. Only those that start or end at midnight (at most two per day) are then
    merged across days.
    """
    minute_runs = stress.filter(is_stressed()).select(
        *SESSION_KEY,
        col("time_window").alias("alert_start"),
        add_seconds("time_window", MINUTE).alias("alert_end"),
        lit(1).alias("stressed_minutes"),
        col("stress_index").alias("peak_stress_index"),
    )
    start = col("alert_start")
    end = col("alert_end")
    is_within_day = (start != floor_time(start, DAY)) & (end != floor_time(end, DAY))
    daily_runs = _merge_adjacent_runs(minute_runs, utc_date(start))
    return _merge_adjacent_runs(daily_runs, when(is_within_day, utc_date(start)))
