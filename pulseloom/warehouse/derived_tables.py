"""Feature and analytics tables, which can always be rebuilt from the star schema."""

from pulseloom.warehouse.table import Partition, Table

SESSION_COLUMNS = "subject_id STRING, session_id STRING, session_type STRING"
MINUTE_METRIC_COLUMNS = """
    avg_eda DOUBLE, avg_temp DOUBLE, avg_hr DOUBLE, hr_std DOUBLE, eda_std DOUBLE, eda_range DOUBLE"""
MINUTE_TOTAL_COLUMNS = """
    eda_count BIGINT, temp_count BIGINT, hr_count BIGINT, eda_sum DOUBLE, temp_sum DOUBLE, hr_sum DOUBLE,
    eda_squares DOUBLE, hr_squares DOUBLE, eda_min DOUBLE, eda_max DOUBLE"""

HRV = Table(
    "derived_hrv_metrics",
    "Heart-rate variability per session and minute",
    f"""{SESSION_COLUMNS}, window_start TIMESTAMP, beat_count BIGINT, sdnn DOUBLE, rmssd DOUBLE, pnn50 DOUBLE,
    mean_ibi_ms DOUBLE, avg_hr_bpm DOUBLE, min_ibi_ms DOUBLE, max_ibi_ms DOUBLE, hrv_category STRING,
    recovery_status STRING""",
    Partition.by_date("minute_date", "window_start"),
    sort_by=("subject_id", "session_id", "window_start"),
    time="window_start",
)

STRESS_INDICATORS = Table(
    "derived_stress_indicators",
    "Stress scores per session and minute",
    f"""{SESSION_COLUMNS}, time_window TIMESTAMP, {MINUTE_METRIC_COLUMNS}, baseline_eda DOUBLE,
    baseline_temp DOUBLE, baseline_hr DOUBLE, eda_change_pct DOUBLE, hr_change_pct DOUBLE,
    temp_delta_celsius DOUBLE, stress_index DOUBLE, stress_state STRING""",
    Partition.by_subject(),
    sort_by=("subject_id", "session_id", "time_window"),
    time="time_window",
)

ZONES = Table(
    "derived_exercise_zones",
    "Training zone and effort points of every exercise heart-rate sample",
    f"""{SESSION_COLUMNS}, measurement_timestamp TIMESTAMP, current_hr DOUBLE, estimated_max_hr BIGINT,
    age BIGINT, hr_percentage DOUBLE, training_zone STRING, effort_points_per_minute BIGINT,
    metabolic_zone STRING""",
    Partition.by_date("measurement_date", "measurement_timestamp"),
    sort_by=("subject_id", "session_id", "measurement_timestamp"),
    time="measurement_timestamp",
    per_sample=True,
)

ZONE_SUMMARY = Table(
    "session_zone_summary",
    "Time and effort per session and training zone",
    f"""{SESSION_COLUMNS}, training_zone STRING, seconds_in_zone BIGINT, minutes_in_zone DOUBLE,
    total_effort_points DOUBLE, avg_hr_in_zone DOUBLE, avg_hr_pct_in_zone DOUBLE""",
)

RECOVERY = Table(
    "analytics_recovery_time",
    "Recovery after the last high-intensity moment of each exercise session",
    f"""{SESSION_COLUMNS}, peak_hr DOUBLE, peak_hr_pct DOUBLE, time_to_25pct_recovery_min DOUBLE,
    time_to_50pct_recovery_min DOUBLE, time_to_75pct_recovery_min DOUBLE, time_to_full_recovery_min DOUBLE,
    avg_recovery_rate_pct_per_min DOUBLE""",
)

STRESS_PATTERNS = Table(
    "analytics_stress_patterns",
    "Stress response and reactor type per subject",
    """subject_id STRING, avg_stress_index DOUBLE, max_stress_index DOUBLE, stress_variability DOUBLE,
    max_eda_spike DOUBLE, max_hr_spike DOUBLE, max_temp_rise DOUBLE, time_to_peak_stress_min BIGINT,
    early_stress_response DOUBLE, late_session_stress DOUBLE, pct_time_stressed DOUBLE, age BIGINT,
    gender STRING, cohort STRING, stress_profile_type STRING""",
)

SEGMENTS = Table(
    "analytics_user_segments",
    "Segment and recommended features per subject",
    """subject_id STRING, age BIGINT, gender STRING, bmi DOUBLE, cohort STRING, avg_aerobic_hr DOUBLE,
    total_aerobic_minutes DOUBLE, total_meps DOUBLE, avg_rmssd DOUBLE, pct_good_recovery DOUBLE,
    avg_stress_level DOUBLE, pct_time_stressed DOUBLE, user_segment STRING, recommended_features STRING""",
)

COHORTS = Table(
    "analytics_cohort_comparison",
    "Volume, stress response and variability per cohort",
    """cohort STRING, unique_subjects BIGINT, total_sessions BIGINT, avg_measurements_per_subject DOUBLE,
    avg_session_duration_min DOUBLE, hr_coverage_pct DOUBLE, eda_coverage_pct DOUBLE, avg_stress_index DOUBLE,
    stress_variability DOUBLE, avg_eda_response_pct DOUBLE, avg_hr_response_pct DOUBLE, avg_rmssd DOUBLE,
    avg_sdnn DOUBLE, pct_good_recovery DOUBLE, protocol_version STRING""",
)

PERFORMANCE = Table(
    "analytics_session_performance",
    "Figures and score per session",
    """session_id STRING, subject_id STRING, session_type STRING, session_date DATE, duration_minutes DOUBLE,
    age BIGINT, gender STRING, estimated_max_hr BIGINT, avg_hr DOUBLE, max_hr DOUBLE, max_hr_pct DOUBLE,
    hr_variability DOUBLE, total_meps DOUBLE, active_minutes DOUBLE, max_zone_minutes DOUBLE,
    avg_stress_index DOUBLE, peak_stress_index DOUBLE, pct_time_stressed DOUBLE, avg_rmssd DOUBLE,
    avg_sdnn DOUBLE, performance_score DOUBLE""",
)

DERIVED_TABLES = (
    HRV,
    STRESS_INDICATORS,
    ZONES,
    ZONE_SUMMARY,
    RECOVERY,
    STRESS_PATTERNS,
    SEGMENTS,
    COHORTS,
    PERFORMANCE,
)
QUALITY_VIEW = "vw_data_quality_report"
