"""Star schema definitions: four dimension tables, two fact tables and an archive for old measurements."""

from dataclasses import replace

from pyspark.sql.functions import trunc

from pulseloom.domain import TIMESTAMP
from pulseloom.warehouse.table import Partition, Table

SUBJECTS = Table(
    "dim_subjects",
    "The people in the study, one row each",
    """
    subject_id STRING NOT NULL COMMENT 'As typed in the roster',
    cohort STRING COMMENT 'The protocol version followed, V1 or V2',
    age BIGINT COMMENT 'Years',
    weight_kg DOUBLE,
    height_cm DOUBLE,
    bmi DOUBLE COMMENT 'Kilograms per square metre of height',
    gender STRING,
    enrollment_date DATE""",
    Partition("enrollment_month", "DATE", lambda: trunc("enrollment_date", "month")),
    sort_by=("subject_id",),
)

SESSIONS = Table(
    "dim_sessions",
    "The session register; a row is added once a session is fully loaded",
    """
    session_id STRING NOT NULL COMMENT 'Subject and session type, joined by an underscore',
    subject_id STRING NOT NULL,
    session_type STRING NOT NULL COMMENT 'STRESS, AEROBIC or ANAEROBIC',
    protocol_version STRING COMMENT 'V1 or V2',
    session_date DATE COMMENT 'UTC date of the first sample',
    session_start_time TIMESTAMP,
    session_end_time TIMESTAMP,
    duration_minutes DOUBLE,
    data_quality_notes STRING COMMENT 'Code of the known issue, if any'""",
    Partition("session_date"),
    sort_by=("subject_id", "session_type"),
)

PROTOCOL_STAGES = Table(
    "dim_protocol_stages",
    "The planned stages of each session type and protocol version",
    """
    stage_id STRING NOT NULL,
    session_type STRING NOT NULL,
    protocol_version STRING,
    stage_name STRING NOT NULL,
    stage_order BIGINT COMMENT 'Counted from 1',
    expected_duration_seconds BIGINT COMMENT 'Null for an open-ended stage',
    stage_description STRING""",
)

SIGNAL_TYPES = Table(
    "dim_signal_types",
    "The signals that a band records",
    """
    signal_type STRING NOT NULL,
    signal_name STRING,
    unit STRING,
    sample_rate_hz DOUBLE COMMENT 'Nominal rate; null for an irregular signal',
    normal_range_min DOUBLE,
    normal_range_max DOUBLE,
    description STRING""",
)

MEASUREMENTS = Table(
    "fact_physiological_measurements",
    "One row per sample of any signal",
    """
    measurement_id STRING NOT NULL COMMENT 'Session, signal and sample number, joined by underscores',
    subject_id STRING NOT NULL,
    session_id STRING NOT NULL,
    measurement_timestamp TIMESTAMP NOT NULL,
    signal_type STRING NOT NULL COMMENT 'A key of dim_signal_types',
    value DOUBLE COMMENT 'In the unit of the signal; finite or null',
    session_type STRING NOT NULL COMMENT 'Repeated from the session to spare a join',
    data_quality_flag STRING COMMENT 'VALID, ARTIFACT or MISSING',
    loaded_at TIMESTAMP NOT NULL COMMENT 'When the row arrived'""",
    Partition.by_date("measurement_date", TIMESTAMP),
    sort_by=("subject_id", "session_type", "signal_type", TIMESTAMP),
    time=TIMESTAMP,
    per_sample=True,
)

STAGE_METRICS = Table(
    "fact_session_metrics",
    "One row per protocol stage of a session",
    """
    metric_id STRING NOT NULL COMMENT 'Session and stage order, joined by an underscore',
    subject_id STRING NOT NULL,
    session_id STRING NOT NULL,
    session_type STRING,
    stage_order BIGINT,
    stage_name STRING,
    stage_start_time TIMESTAMP COMMENT 'Inclusive',
    stage_end_time TIMESTAMP COMMENT 'Exclusive',
    duration_seconds BIGINT,
    avg_hr DOUBLE,
    max_hr DOUBLE,
    min_hr DOUBLE,
    hr_std DOUBLE,
    hrv_sdnn DOUBLE COMMENT 'Milliseconds',
    hrv_rmssd DOUBLE COMMENT 'Milliseconds',
    hrv_pnn50 DOUBLE COMMENT 'Percent',
    avg_eda DOUBLE,
    max_eda DOUBLE,
    eda_peaks_count BIGINT COMMENT 'Skin-conductance responses',
    eda_auc DOUBLE COMMENT 'Microsiemens-seconds',
    avg_temp DOUBLE,
    temp_change_from_baseline DOUBLE,
    total_movement_magnitude DOUBLE COMMENT 'In g, gravity included',
    avg_acceleration DOUBLE,
    stress_index DOUBLE,
    exertion_level STRING COMMENT 'Training zone of the mean heart rate',
    self_reported_stress BIGINT COMMENT 'From 1 to 10; stress sessions only'""",
    Partition.by_date("stage_date", "stage_start_time"),
    sort_by=("subject_id", "session_type", "stage_order"),
)

BASE_TABLES = (
    SUBJECTS,
    SESSIONS,
    PROTOCOL_STAGES,
    SIGNAL_TYPES,
    MEASUREMENTS,
    STAGE_METRICS,
)

ARCHIVE = replace(
    MEASUREMENTS,
    name="archive_physiological_measurements",
    description="Measurements past their retention",
)
