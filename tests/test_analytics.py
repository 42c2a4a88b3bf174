"""Test recovery, reactor types, segments, scores and budgets against hand-computed values."""

from datetime import date

import pytest
from pytest import approx

from pulseloom.operators import performance, recovery, segments, usage
from pulseloom.operators.stress_patterns import stress_patterns
from pulseloom.plans.study import Study
from pulseloom.sources.literals import create_dataframe
from tests.builders import (
    DAY,
    START,
    timestamp_at,
    collect_as_map,
    append_input_tables,
    collect_single_record,
    sample,
    make_series,
    session,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    rows = make_series(
        "HR", [190, 165, 140, 110, 95], step=60, subject="sprinter", kind="ANAEROBIC"
    )
    rows += make_series("HR", [180] * 800, subject="rider", kind="AEROBIC")
    for start, eda_level in ((0, 4), (600, 0)):
        rows += [
            sample("EDA", start, eda_level),
            sample("TEMP", start, 30),
            *make_series("HR", [60, 60], start),
        ]
    data_dir = append_input_tables(
        tmp_path_factory.mktemp("study"),
        measurements=rows,
        dim_subjects=[
            {"subject_id": subject, "age": 20}
            for subject in ("sprinter", "rider", "absent", "S1")
        ],
        dim_sessions=[
            session("rider", "AEROBIC"),
            session("absent", "AEROBIC"),
            session("absent"),
            session(),
        ],
    )
    return Study(spark, data_dir)


def test_recovery_is_timed_from_last_high_intensity_sample_and_relative_to_peak_hr(
    study,
):
    sprint_recovery = collect_single_record(
        study.recovery.filter("subject_id = 'sprinter'")
    )
    recovery_minutes = [
        sprint_recovery[f"time_to_{threshold}_recovery_min"]
        for threshold in ("25pct", "full", "50pct", "75pct")
    ]
    assert (sprint_recovery["peak_hr"], recovery_minutes) == (190, [1, 2, 3, None])
    assert sprint_recovery["avg_recovery_rate_pct_per_min"] == approx(50 / 3)


def test_subjects_with_null_recovery_time_rank_last(study):
    ranking = recovery.fastest_recoverers(study.recovery).collect()
    assert [tuple(row) for row in ranking] == [("sprinter", 3), ("rider", None)]


def test_scores_are_null_without_heart_rate_and_unclamped_for_stress(study):
    assert collect_as_map(study.performance, "session_id", "performance_score") == {
        "rider_AEROBIC": 85,
        "absent_AEROBIC": None,
        "absent_STRESS": 100,
        "S1_STRESS": approx(110),
    }


def test_effort_is_not_misattributed_when_subjects_share_a_session_id(spark, study):
    session_rows = [
        session("rider", "AEROBIC"),
        session("absent", "AEROBIC") | {"session_id": "rider_AEROBIC"},
    ]
    effort_df = performance.registered_effort(
        table(spark, "dim_sessions", session_rows), study.subjects, study.zone_summary
    )
    assert collect_as_map(
        performance.effort_leaderboard(effort_df), "subject_id", "lifetime_meps"
    ) == {"rider": 80, "absent": 0}


def test_subject_without_data_is_casual_despite_zero_filled_metrics(study):
    segment_row = collect_single_record(study.segments.filter("subject_id = 'absent'"))
    assert (
        segment_row["user_segment"],
        segment_row["recommended_features"],
        segment_row["avg_rmssd"],
    ) == ("CASUAL", "", 0)


def test_first_matching_segment_takes_precedence(spark):
    metric_columns = "max_aerobic_intensity avg_rmssd pct_low_hrv avg_stress_level pct_time_stressed avg_aerobic_hr"
    metric_columns = [*metric_columns.split(), "total_meps", "total_aerobic_minutes"]
    profiles = [
        ("ATHLETE", 86, 31, 0.9, 0.9, 0.9, 100, 201, 30),
        ("RECOVERY_FOCUSED", 85, 19, None, 0.9, 0.9, 100, 10, 30),
        ("STRESS_MANAGEMENT", 86, 30, 0.5, None, 0.61, 100, 10, 30),
        ("BEGINNER", None, 20, 0.3, 0.5, 0.6, 139, 99, 30),
        ("ACTIVE", None, 25, None, 0.4, None, 120, 100, 20.01),
        ("CASUAL", None, None, None, None, None, 140, 10, 20),
    ]
    profiles_df = create_dataframe(
        spark,
        profiles,
        "subject_id STRING, " + ", ".join(f"{name} DOUBLE" for name in metric_columns),
    )
    assert all(
        expected == actual
        for expected, actual in profiles_df.select(
            "subject_id", segments.assign_segment()
        ).collect()
    )
    features = collect_as_map(
        segments.recommended_features(profiles_df), "subject_id", "recommended_features"
    )
    assert (
        features["ATHLETE"]
        == "Stress Tracking, Performance Analytics, Beginner Programs, HRV Training"
    )
    assert (features["BEGINNER"], features["ACTIVE"]) == (
        "Stress Tracking, Recovery Coach",
        "",
    )


def test_stress_patterns_use_first_matching_reactor_type_and_earliest_peak(spark):
    stress_indexes = {
        "FAST_REACTOR": [0.6, 0.9, 0.9],
        "HIGH_REACTOR": [0.5, 0.9, 0.1],
        "VARIABLE_REACTOR": [-0.5, 0.7, 0.0],
        "GOOD_RECOVERER": [0.3, 0.4, 0.1],
        "MODERATE_REACTOR": [None, None, None],
    }
    rows = [
        (subject, minute, phase, stress_index, "CALM", 0, 0, 0)
        for subject, values in stress_indexes.items()
        for minute, phase, stress_index in zip(
            (5, 10, 20), ("EARLY", "MIDDLE", "LATE"), values, strict=True
        )
    ]
    timeline_df = create_dataframe(
        spark,
        rows,
        """subject_id STRING, minutes_into_session BIGINT, session_phase STRING, stress_index DOUBLE,
        stress_state STRING, eda_change_pct DOUBLE, hr_change_pct DOUBLE, temp_delta_celsius DOUBLE""",
    )
    patterns_df = stress_patterns(
        timeline_df,
        table(
            spark,
            "dim_subjects",
            [{"subject_id": subject} for subject in stress_indexes],
        ),
    )
    assert collect_sorted_tuples(
        patterns_df, "subject_id", "stress_profile_type", "time_to_peak_stress_min"
    ) == [
        (subject, subject, values[0] and 10)
        for subject, values in sorted(stress_indexes.items())
    ]


def make_query_job(offset_seconds, terabytes):
    bytes_billed = round(terabytes * 2**40)
    return {
        "creation_time": timestamp_at(offset_seconds),
        "total_bytes_billed": bytes_billed,
        "statement_type": "SELECT",
        "job_type": "QUERY",
    }


@pytest.mark.parametrize(
    ("used", "status"), [(0.79, "HEALTHY"), (0.8, "WARNING"), (1, "ALERT")]
)
def test_budget_thresholds_are_inclusive(spark, used, status):
    jobs_df = table(
        spark, "job_log", [make_query_job(0, used), make_query_job(-20 * DAY, 5)]
    )
    assert (
        collect_single_record(usage.monthly_budget_status(jobs_df, START))["status"]
        == status
    )


def test_weeks_start_on_sunday(spark):
    weekend_jobs_df = table(
        spark, "job_log", [make_query_job(0, 1), make_query_job(DAY, 2)]
    )
    weeks = usage.weekly_query_usage(weekend_jobs_df, START).collect()
    assert [tuple(week) for week in weeks] == [
        (date(2025, 2, 16), 2048),
        (date(2025, 2, 9), 1024),
    ]
