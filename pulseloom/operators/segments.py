"""Subject profiles, rule-based segmentation and product feature recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    when,
)

from pulseloom.domain import EXERCISE_TYPES, STRESS
from pulseloom.functions.numeric import fraction_of_rows
from pulseloom.functions.rules import first_match
from pulseloom.operators.hrv import has_low_hrv, is_well_recovered
from pulseloom.operators.stress import is_stressed
from pulseloom.operators.zones import total_minutes, total_effort_points

DEMOGRAPHIC_COLUMNS = ("age", "gender", "bmi", "cohort")
SEGMENT_METRICS = (
    "avg_aerobic_hr",
    "total_aerobic_minutes",
    "total_meps",
    "avg_rmssd",
    "pct_good_recovery",
    "avg_stress_level",
    "pct_time_stressed",
)

# Segment name -> SQL predicate on a profile, in order of precedence. The default segment is CASUAL.
SEGMENT_RULES = {
    "ATHLETE": "max_aerobic_intensity > 85 AND avg_rmssd > 30",
    "RECOVERY_FOCUSED": "pct_low_hrv > 0.5 OR avg_rmssd < 20",
    "STRESS_MANAGEMENT": "avg_stress_level > 0.5 OR pct_time_stressed > 0.6",
    "BEGINNER": "avg_aerobic_hr < 140 AND total_meps < 100",
    "ACTIVE": "total_aerobic_minutes > 20",
}

# Product feature -> SQL predicate on a profile that triggers the recommendation, in output order.
FEATURE_RULES = {
    "Stress Tracking": "avg_stress_level > 0.4",
    "Recovery Coach": "avg_rmssd < 25",
    "Performance Analytics": "total_meps > 200",
    "Beginner Programs": "avg_aerobic_hr < 120",
    "HRV Training": "pct_low_hrv > 0.3",
}


def _exercise_aggregates(session_type: str) -> list[Column]:
    matches_type = col("session_type") == session_type
    type_name = session_type.lower()
    return [
        avg(when(matches_type, col("avg_hr_in_zone"))).alias(f"avg_{type_name}_hr"),
        F.max(when(matches_type, col("avg_hr_pct_in_zone"))).alias(
            f"max_{type_name}_intensity"
        ),
        total_minutes(matches_type).alias(f"total_{type_name}_minutes"),
    ]


def subject_profiles(
    subjects: DataFrame, zone_summary: DataFrame, hrv: DataFrame, stress: DataFrame
) -> DataFrame:
    """Join each subject's demographics with exercise, recovery and stress metrics. Missing metrics are null."""
    exercise_metrics = zone_summary.groupBy("subject_id").agg(
        *(
            agg_expr
            for session_type in EXERCISE_TYPES
            for agg_expr in _exercise_aggregates(session_type)
        ),
        total_effort_points().alias("total_meps"),
    )
    recovery_metrics = hrv.groupBy("subject_id").agg(
        avg("rmssd").alias("avg_rmssd"),
        avg("sdnn").alias("avg_sdnn"),
        fraction_of_rows(is_well_recovered()).alias("pct_good_recovery"),
        fraction_of_rows(has_low_hrv()).alias("pct_low_hrv"),
    )
    stress_metrics = (
        stress.filter(col("session_type") == STRESS)
        .groupBy("subject_id")
        .agg(
            avg("stress_index").alias("avg_stress_level"),
            fraction_of_rows(is_stressed()).alias("pct_time_stressed"),
        )
    )
    profiles = subjects.select("subject_id", *DEMOGRAPHIC_COLUMNS)
    for metrics in (exercise_metrics, recovery_metrics, stress_metrics):
        profiles = profiles.join(metrics, "subject_id", "left")
    return profiles


def assign_segment() -> Column:
    """Return the first segment whose rule matches the profile. Comparisons on null metrics never match."""
    return first_match(
        ((expr(rule), name) for name, rule in SEGMENT_RULES.items()), "CASUAL"
    )


def feature_list() -> Column:
    """Return the features whose rules match the profile as a comma-separated string."""
    return concat_ws(
        ", ", *(when(expr(rule), name) for name, rule in FEATURE_RULES.items())
    )


def recommended_features(profiles: DataFrame) -> DataFrame:
    """Return the rule-based feature recommendations for each subject."""
    return profiles.select("subject_id", feature_list().alias("recommended_features"))


def user_segments(profiles: DataFrame) -> DataFrame:
    """Return each subject's segment and recommendations. Null metrics are filled with 0 after rule evaluation."""
    return profiles.select(
        "subject_id",
        *DEMOGRAPHIC_COLUMNS,
        *(coalesce(name, lit(0.0)).alias(name) for name in SEGMENT_METRICS),
        assign_segment().alias("user_segment"),
        feature_list().alias("recommended_features"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the user count and average metrics per segment, largest segment first."""
    return (
        segments.groupBy("user_segment")
        .agg(
            count("*").alias("users"),
            F.round(avg("age"), 1).alias("avg_age"),
            F.round(avg("total_meps"), 1).alias("avg_meps"),
            F.round(avg("avg_stress_level"), 2).alias("avg_stress"),
            F.round(avg("pct_good_recovery") * 100, 1).alias("pct_good_recovery"),
        )
        .orderBy(desc("users"), "user_segment")
    )


def segment_feature_counts(segments: DataFrame) -> DataFrame:
    """Count subjects per segment and combination of recommended features."""
    return segments.groupBy("user_segment", "recommended_features").agg(
        count("*").alias("users")
    )
