"""Per-subject stress response patterns over the course of a stress session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    max_by,
    stddev_samp,
    struct,
    when,
)

from pulseloom.domain import STRESS
from pulseloom.functions.numeric import percentage_of_rows
from pulseloom.functions.rules import bucketize, first_match
from pulseloom.functions.time import whole_minutes_between
from pulseloom.operators.stress import is_stressed
from pulseloom.plans.skew import join_lookup

# Upper bound of each session phase, in elapsed minutes. Anything later is LATE.
SESSION_PHASES = {"EARLY": 10, "MIDDLE": 20}
EARLY_RESPONSE_MINUTES = 5
HIGH_STRESS_INDEX = 0.7


def stress_timeline(stress_scores: DataFrame) -> DataFrame:
    """Return per-minute scores for stress sessions, with the phase and minutes elapsed since the first window."""
    session_starts = stress_scores.groupBy("session_id").agg(
        F.min("time_window").alias("first_minute")
    )
    elapsed_minutes = whole_minutes_between("first_minute", "time_window")
    stress_session_scores = stress_scores.filter(col("session_type") == STRESS)
    return join_lookup(
        stress_session_scores, session_starts, ["session_id"], "time_window"
    ).select(
        "subject_id",
        "session_id",
        "time_window",
        "stress_index",
        "stress_state",
        "eda_change_pct",
        "hr_change_pct",
        "temp_delta_celsius",
        elapsed_minutes.alias("minutes_into_session"),
        bucketize(elapsed_minutes, SESSION_PHASES, "LATE").alias("session_phase"),
    )


def stress_patterns(timeline: DataFrame, subjects: DataFrame) -> DataFrame:
    """Aggregate stress response metrics for each known subject and assign one of five reactor types."""
    stress_index = col("stress_index")
    elapsed_minutes = col("minutes_into_session")
    earliest_peak_key = when(
        stress_index.isNotNull(), struct(stress_index, -elapsed_minutes)
    )
    responses = timeline.groupBy("subject_id").agg(
        avg(stress_index).alias("avg_stress_index"),
        F.max(stress_index).alias("max_stress_index"),
        stddev_samp(stress_index).alias("stress_variability"),
        F.max("eda_change_pct").alias("max_eda_spike"),
        F.max("hr_change_pct").alias("max_hr_spike"),
        F.max("temp_delta_celsius").alias("max_temp_rise"),
        max_by(elapsed_minutes, earliest_peak_key).alias("time_to_peak_stress_min"),
        F.max(when(elapsed_minutes <= EARLY_RESPONSE_MINUTES, stress_index)).alias(
            "early_stress_response"
        ),
        avg(when(col("session_phase") == "LATE", stress_index)).alias(
            "late_session_stress"
        ),
        percentage_of_rows(is_stressed()).alias("pct_time_stressed"),
    )
    reactor_type_rules = [
        (col("early_stress_response") > 0.5, "FAST_REACTOR"),
        (col("max_stress_index") > HIGH_STRESS_INDEX, "HIGH_REACTOR"),
        (col("stress_variability") > 0.3, "VARIABLE_REACTOR"),
        (col("late_session_stress") < 0.7 * col("avg_stress_index"), "GOOD_RECOVERER"),
    ]
    return responses.join(
        subjects.select("subject_id", "age", "gender", "cohort"), "subject_id"
    ).withColumn(
        "stress_profile_type", first_match(reactor_type_rules, "MODERATE_REACTOR")
    )


def stress_profile_summary(patterns: DataFrame) -> DataFrame:
    """Return the subject count and mean response metrics per reactor type, highest average stress first."""
    return (
        patterns.groupBy("stress_profile_type")
        .agg(
            count("*").alias("subject_count"),
            F.round(avg("avg_stress_index"), 3).alias("avg_stress"),
            F.round(avg("max_eda_spike") * 100, 1).alias("avg_max_eda_increase_pct"),
            F.round(avg("pct_time_stressed"), 1).alias("avg_pct_time_stressed"),
            F.round(avg("time_to_peak_stress_min"), 1).alias("avg_time_to_peak_min"),
        )
        .orderBy(desc_nulls_last("avg_stress"))
    )


def high_reactors(patterns: DataFrame) -> DataFrame:
    """Return subjects classified as HIGH_REACTOR, highest peak stress first."""
    return (
        patterns.filter(col("stress_profile_type") == "HIGH_REACTOR")
        .select("subject_id", "max_stress_index", "pct_time_stressed")
        .orderBy(desc("max_stress_index"))
    )


def stress_feature_candidates(patterns: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return subjects with high peak stress who are not enrolled in the stress-management feature."""
    return (
        patterns.filter(col("max_stress_index") > HIGH_STRESS_INDEX)
        .join(enrolments.select("subject_id").distinct(), "subject_id", "left_anti")
        .select("subject_id")
    )
