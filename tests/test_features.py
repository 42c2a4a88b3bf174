"""Hand-computed test cases for heart rate variability (HRV), stress, exercise zones and session stages."""

import pytest
from pytest import approx

from pulseloom.operators import hrv, stage_metrics, stages, stress, zones
from pulseloom.operators.stress_alerts import stress_alerts
from tests.builders import (
    DAY,
    timestamp_at,
    collect_as_map,
    collect_single_record,
    collect_records,
    sample,
    make_series,
    session,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

BEATS_MS = [800, 850, 2500, 790, 860, 800, 900]


def compute_stress_indicators(spark, rows, start=0):
    minutes_df = stress.minute_signals(table(spark, "measurements", rows))
    baselines_df = stress.subject_baselines(
        minutes_df, table(spark, "dim_sessions", [session(start=start)] * 2)
    )
    return stress.stress_indicators(minutes_df, baselines_df)


def compute_exercise_zones(spark, heart_rates, age=20):
    subjects_df = table(spark, "dim_subjects", [{"subject_id": "S1", "age": age}])
    return zones.exercise_zones(
        table(spark, "measurements", make_series("HR", heart_rates, kind="AEROBIC")),
        subjects_df,
    )


def compute_stage_bounds(spark, *offsets_seconds):
    markers = [
        {
            "subject_id": "S1",
            "session_type": "STRESS",
            "marker_time": timestamp_at(offset),
        }
        for offset in offsets_seconds
    ]
    return stages.stage_bounds(table(spark, "markers", markers))


@pytest.mark.parametrize(("unit", "scale"), [("ms", 1), ("s", 1000)])
def test_hrv_successive_differences_skip_invalid_beat(spark, unit, scale):
    beats_df = table(
        spark, "measurements", make_series("IBI", [beat / scale for beat in BEATS_MS])
    )
    record = collect_single_record(hrv.hrv_metrics(beats_df, unit))
    metrics = [
        record[name]
        for name in (
            "beat_count",
            "mean_ibi_ms",
            "sdnn",
            "rmssd",
            "pnn50",
            "avg_hr_bpm",
        )
    ]
    assert metrics == approx([5, 840, 45.2769, 70.1427, 80, 71.4286], abs=1e-4)
    assert (record["hrv_category"], record["recovery_status"]) == (
        "LOW_HRV",
        "GOOD_RECOVERY",
    )


def test_first_beat_of_session_is_only_used_as_lag_value(spark):
    five_beats = make_series("IBI", [1.0] * 5)
    assert hrv.hrv_metrics(table(spark, "measurements", five_beats)).isEmpty()
    record = collect_single_record(
        hrv.hrv_metrics(
            table(spark, "measurements", [sample("IBI", -90 * DAY, 0.5), *five_beats])
        )
    )
    assert (record["sdnn"], record["rmssd"], record["pnn50"]) == (
        0,
        approx(500 / 5**0.5),
        20,
    )


def test_hrv_windows_aggregate_multiple_minutes(spark):
    beats_df = hrv.filter_valid_beats(
        table(spark, "measurements", make_series("IBI", [1.0] * 20, step=30))
    )
    assert collect_as_map(
        hrv.hrv_windows(beats_df, minutes=5), "window_start", "beat_count"
    ) == {timestamp_at(0): 9, timestamp_at(300): 10}


@pytest.mark.parametrize(("start", "baseline"), [(19, 2.0), (0, 1.5)])
def test_mid_minute_start_includes_extra_baseline_minute(spark, start, baseline):
    indicators_df = compute_stress_indicators(
        spark, make_series("EDA", range(7), start=30, step=60), start
    )
    assert set(
        collect_as_map(indicators_df, "time_window", "baseline_eda").values()
    ) == {baseline}


def test_missing_input_nulls_stress_index_but_not_stress_state(spark):
    rows = [
        sample("EDA", 0, 2),
        sample("HR", 0, 60),
        sample("TEMP", 0, 32),
        sample("TEMP", 600, 33),
    ]
    for start in (600, 660):
        rows += [sample("EDA", start, 3), *make_series("HR", [61, 66, 71], start)]
    assert collect_sorted_tuples(
        compute_stress_indicators(spark, rows),
        "time_window",
        "stress_index",
        "stress_state",
    ) == [
        (timestamp_at(0), None, "CALM"),
        (timestamp_at(600), approx(0.425), "STRESSED"),
        (timestamp_at(660), None, "STRESSED"),
    ]


def test_subject_without_baseline_eda_is_not_scored(spark):
    assert compute_stress_indicators(
        spark, [sample("HR", 0, 60), sample("EDA", 600, 3)]
    ).isEmpty()


def test_stress_alert_spans_multiple_days_and_ends_at_gap(spark):
    duration_minutes = 3 * DAY // 60
    rows = [
        sample("EDA", 0, 1),
        *make_series("EDA", [2] * duration_minutes, 600, 60),
        sample("EDA", 660 + 3 * DAY, 2),
    ]
    assert collect_sorted_tuples(
        stress_alerts(compute_stress_indicators(spark, rows)),
        "alert_start",
        "alert_end",
        "stressed_minutes",
    ) == [
        (timestamp_at(600), timestamp_at(600 + 3 * DAY), duration_minutes),
        (timestamp_at(660 + 3 * DAY), timestamp_at(720 + 3 * DAY), 1),
    ]


def test_zone_lower_bounds_are_inclusive(spark):
    actual = collect_sorted_tuples(
        compute_exercise_zones(spark, [39, 99, 100, 140, 170, 180, 221]),
        "current_hr",
        "training_zone",
        "metabolic_zone",
    )
    assert actual == [
        (99, "ZONE_0_RECOVERY", "AEROBIC_LOW"),
        (100, "ZONE_1_EASY", "AEROBIC_LOW"),
        (140, "ZONE_3_HARD", "AEROBIC_MODERATE"),
        (170, "ZONE_4_VERY_HARD", "AEROBIC_HIGH"),
        (180, "ZONE_5_MAXIMUM", "ANAEROBIC"),
    ]


@pytest.mark.parametrize("age", [None, 220])
def test_null_or_zero_max_hr_defaults_to_top_zone(spark, age):
    actual = collect_sorted_tuples(
        compute_exercise_zones(spark, [50], age),
        "hr_percentage",
        "training_zone",
        "effort_points_per_minute",
    )
    assert actual == [(None, "ZONE_5_MAXIMUM", 6)]


def test_ninety_seconds_in_hard_zone_earn_six_effort_points(spark):
    summary = collect_single_record(
        zones.session_zone_summary(compute_exercise_zones(spark, [150] * 90))
    )
    assert (summary["minutes_in_zone"], summary["total_effort_points"]) == (1.5, 6)


def test_stage_bounds_use_consecutive_distinct_markers(spark):
    actual = collect_sorted_tuples(
        compute_stage_bounds(spark, 900, 0, 0, 60),
        "stage_order",
        "stage_start_time",
        "stage_end_time",
    )
    assert actual == [
        (1, timestamp_at(0), timestamp_at(60)),
        (2, timestamp_at(60), timestamp_at(900)),
    ]


def test_eda_response_is_measured_trough_to_peak_within_stage(spark):
    slow_rise = [1, 1.02, 1.04, 1.06, 1.06]
    subthreshold_rise = [1, 1.01, 1]
    truncated_rise = [2]
    rows = make_series(
        "EDA", [*slow_rise, *subthreshold_rise, *truncated_rise, 1], step=200
    )
    rows += [
        sample(axis, 0, g)
        for axis, g in (("ACC_X", 2), ("ACC_X", 1), ("ACC_Y", 3), ("ACC_Z", 6))
    ]
    rows += [sample("ACC_X", 1, 9)]
    stages_df = compute_stage_bounds(spark, 0, 1800, 1900, 2000)
    measurements_df = table(spark, "measurements", rows)
    samples_df = stage_metrics.assign_samples_to_stages(
        stages_df, measurements_df, *stage_metrics.RESPONSE_SIGNALS
    )
    metrics_df = stage_metrics.stage_eda_and_movement(stages_df, samples_df)
    assert [
        (stage["eda_peaks_count"], stage["eda_auc"], stage["total_movement_magnitude"])
        for stage in collect_records(metrics_df.orderBy("stage_order"))
    ] == [(1, approx(1738), 7), (0, 0, None), (None, None, None)]
