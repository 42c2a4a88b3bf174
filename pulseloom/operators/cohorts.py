"""Compare the two protocol cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    when,
)

from pulseloom.domain import TIMESTAMP
from pulseloom.functions.numeric import percentage, percentage_of_rows
from pulseloom.functions.time import whole_minutes_between
from pulseloom.operators.hrv import is_well_recovered
from pulseloom.operators.timeseries import filter_since
from pulseloom.plans.skew import join_lookup


def volume_aggregates() -> list[Column]:
    """Return aggregates for the total, HR and EDA row counts and the first and last measurement timestamps."""
    return [
        count("*").alias("rows"),
        count_if(col("signal_type") == "HR").alias("hr_rows"),
        count_if(col("signal_type") == "EDA").alias("eda_rows"),
        F.min(TIMESTAMP).alias("first"),
        F.max(TIMESTAMP).alias("last"),
    ]


def session_volumes(measurements: DataFrame) -> DataFrame:
    """Compute ``volume_aggregates`` for each session."""
    return (
        filter_since(measurements)
        .groupBy("subject_id", "session_id")
        .agg(*volume_aggregates())
    )


def cohort_coverage(volumes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute subject and session counts, data volume and signal coverage per cohort.

    Average session duration is weighted by measurement count. ``volumes`` has the ``session_volumes`` schema,
    but may contain multiple rows per session.
    """
    sessions = volumes.join(subjects.select("subject_id", "cohort"), "subject_id")
    session_window = Window.partitionBy("session_id")
    duration_minutes = whole_minutes_between(
        F.min("first").over(session_window), F.max("last").over(session_window)
    )
    total_rows = F.sum("rows")
    return (
        sessions.withColumn(
            "row_minutes", duration_minutes.cast("double") * col("rows")
        )
        .groupBy("cohort")
        .agg(
            count_distinct("subject_id").alias("unique_subjects"),
            count_distinct("session_id").alias("total_sessions"),
            F.round(total_rows / count_distinct("subject_id")).alias(
                "avg_measurements_per_subject"
            ),
            F.round(F.sum("row_minutes") / total_rows, 1).alias(
                "avg_session_duration_min"
            ),
            F.round(percentage(F.sum("hr_rows"), total_rows), 1).alias(
                "hr_coverage_pct"
            ),
            F.round(percentage(F.sum("eda_rows"), total_rows), 1).alias(
                "eda_coverage_pct"
            ),
        )
    )


def cohort_comparison(
    volumes: DataFrame, subjects: DataFrame, stress: DataFrame, hrv: DataFrame
) -> DataFrame:
    """Join ``cohort_coverage`` with stress response and HRV statistics, pooled over each cohort's minutes."""
    cohorts = subjects.select("subject_id", "cohort")
    stress_stats = (
        join_lookup(stress, cohorts, ["subject_id"], "time_window")
        .groupBy("cohort")
        .agg(
            F.round(avg("stress_index"), 3).alias("avg_stress_index"),
            F.round(stddev_samp("stress_index"), 3).alias("stress_variability"),
            F.round(avg("eda_change_pct") * 100, 1).alias("avg_eda_response_pct"),
            F.round(avg("hr_change_pct") * 100, 1).alias("avg_hr_response_pct"),
        )
    )
    hrv_stats = (
        join_lookup(hrv, cohorts, ["subject_id"], "window_start")
        .groupBy("cohort")
        .agg(
            F.round(avg("rmssd"), 1).alias("avg_rmssd"),
            F.round(avg("sdnn"), 1).alias("avg_sdnn"),
            F.round(percentage_of_rows(is_well_recovered()), 1).alias(
                "pct_good_recovery"
            ),
        )
    )
    protocol_version = when(col("cohort") == "V2", "IMPROVED_PROTOCOL").otherwise(
        "ORIGINAL_PROTOCOL"
    )
    return (
        cohort_coverage(volumes, subjects)
        .join(stress_stats, "cohort", "left")
        .join(hrv_stats, "cohort", "left")
        .withColumn("protocol_version", protocol_version)
    )
