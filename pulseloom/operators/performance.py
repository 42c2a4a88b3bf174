"""Per-session performance scores and the rankings derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, stddev_samp, when

from pulseloom.domain import EXERCISE_TYPES, STRESS
from pulseloom.functions.numeric import exact_sum, percentage, percentage_of_rows
from pulseloom.functions.rules import age_predicted_max_hr, first_match
from pulseloom.functions.time import MINUTE
from pulseloom.operators.stress import is_stressed
from pulseloom.operators.timeseries import filter_valid_samples
from pulseloom.operators.zones import TOP_ZONE, total_minutes, total_effort_points

# Join on all three columns so a session row that reuses another subject's session ID does not get their metrics.
_JOIN_KEY = ["session_id", "subject_id", "session_type"]
_EFFORT_COLUMNS = ["total_meps", "active_minutes", "max_zone_minutes"]


def registered_effort(
    sessions: DataFrame, subjects: DataFrame, zone_summary: DataFrame
) -> DataFrame:
    """Deduplicate the sessions of known subjects and add effort metrics, which are zero without exercise data."""
    effort = zone_summary.groupBy(*_JOIN_KEY).agg(
        total_effort_points().alias("total_meps"),
        total_minutes().alias("active_minutes"),
        total_minutes(col("training_zone") == TOP_ZONE).alias("max_zone_minutes"),
    )
    return (
        sessions.groupBy(*_JOIN_KEY)
        .agg(
            F.min("session_date").alias("session_date"),
            F.max("duration_minutes").alias("duration_minutes"),
        )
        .join(subjects.select("subject_id", "age", "gender"), "subject_id")
        .join(effort, _JOIN_KEY, "left")
        .fillna(0.0, _EFFORT_COLUMNS)
    )


def session_heart_rate(measurements: DataFrame) -> DataFrame:
    """Compute the mean, maximum and standard deviation of heart rate per session."""
    return (
        filter_valid_samples(measurements, "HR")
        .groupBy(*_JOIN_KEY)
        .agg(
            avg("value").alias("avg_hr"),
            F.max("value").alias("max_hr"),
            stddev_samp("value").alias("hr_variability"),
        )
    )


def _aggregate_session_metrics(stress: DataFrame, hrv: DataFrame) -> list[DataFrame]:
    """Pre-aggregate stress and HRV metrics to one row per session before joining."""
    return [
        stress.groupBy(*_JOIN_KEY).agg(
            avg("stress_index").alias("avg_stress_index"),
            F.max("stress_index").alias("peak_stress_index"),
            percentage_of_rows(is_stressed()).alias("pct_time_stressed"),
        ),
        hrv.groupBy(*_JOIN_KEY).agg(
            avg("rmssd").alias("avg_rmssd"), avg("sdnn").alias("avg_sdnn")
        ),
    ]


def session_performance(
    effort: DataFrame, stress: DataFrame, hrv: DataFrame, heart_rate: DataFrame
) -> DataFrame:
    """Join ``registered_effort`` with ``session_heart_rate``, stress and HRV metrics, and score each session.

    An exercise session's score is the mean of its effort points and peak intensity, capped at 100. A stress
    session's score is 100 minus its mean stress index as a percentage, and is not clamped.
    """
    joined = effort
    for metrics in (heart_rate, *_aggregate_session_metrics(stress, hrv)):
        joined = joined.join(metrics, _JOIN_KEY, "left")

    max_hr_pct = percentage(col("max_hr"), age_predicted_max_hr())
    exercise_score = (col("total_meps") + max_hr_pct) / 2
    score_rules = [
        (
            col("session_type").isin(*EXERCISE_TYPES),
            when(exercise_score > 100, 100.0).otherwise(exercise_score),
        ),
        (
            col("session_type") == STRESS,
            100 - 100 * coalesce("avg_stress_index", lit(0.0)),
        ),
    ]
    return joined.select(
        *_JOIN_KEY,
        "session_date",
        "duration_minutes",
        "age",
        "gender",
        age_predicted_max_hr().alias("estimated_max_hr"),
        *(F.round(name, 1).alias(name) for name in ("avg_hr", "max_hr")),
        F.round(max_hr_pct, 1).alias("max_hr_pct"),
        F.round("hr_variability", 1).alias("hr_variability"),
        *_EFFORT_COLUMNS,
        *(
            F.round(name, 3).alias(name)
            for name in ("avg_stress_index", "peak_stress_index")
        ),
        *(
            F.round(name, 1).alias(name)
            for name in ("pct_time_stressed", "avg_rmssd", "avg_sdnn")
        ),
        first_match(score_rules).alias("performance_score"),
    )


def top_sessions(performance: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` sessions ranked by performance score rounded to one decimal place."""
    score = F.round("performance_score", 1).alias("performance_score")
    return (
        performance.filter(col("performance_score").isNotNull())
        .select(*_JOIN_KEY, "session_date", "total_meps", "max_hr_pct", score)
        .orderBy(desc("performance_score"), *_JOIN_KEY)
        .limit(top)
    )


def effort_leaderboard(performance: DataFrame) -> DataFrame:
    """Rank subjects by total effort points across their registered sessions, in descending order."""
    return (
        performance.groupBy("subject_id")
        .agg(exact_sum(col("total_meps"), MINUTE).alias("lifetime_meps"))
        .orderBy(desc("lifetime_meps"))
    )
