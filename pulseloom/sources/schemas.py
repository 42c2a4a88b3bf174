"""Input table schemas. Explicit schemas avoid a scan for schema inference and allow streaming reads."""

SCHEMAS = {
    "measurements": """
        measurement_id STRING, subject_id STRING, session_id STRING, measurement_timestamp TIMESTAMP,
        signal_type STRING, value DOUBLE, session_type STRING, data_quality_flag STRING,
        loaded_at TIMESTAMP""",
    "dim_subjects": """
        subject_id STRING, cohort STRING, age BIGINT, weight_kg DOUBLE, height_cm DOUBLE, bmi DOUBLE,
        gender STRING, enrollment_date DATE""",
    "dim_sessions": """
        session_id STRING, subject_id STRING, session_type STRING, protocol_version STRING,
        session_date DATE, session_start_time TIMESTAMP, session_end_time TIMESTAMP,
        duration_minutes DOUBLE, data_quality_notes STRING""",
    "sensor_files": "path STRING, modified_at TIMESTAMP, content STRING",
    "known_issues": "subject_id STRING, session_type STRING, issue STRING",
    "subject_info": """
        line_no BIGINT, info STRING, gender STRING, age STRING, height_cm STRING, weight_kg STRING""",
    "markers": "subject_id STRING, session_type STRING, marker_time TIMESTAMP",
    "protocol_stages": """
        stage_id STRING, session_type STRING, protocol_version STRING, stage_name STRING,
        stage_order BIGINT, expected_duration_seconds BIGINT, stage_description STRING""",
    "stress_reports": "subject_id STRING, stage_name STRING, self_reported_stress BIGINT",
    "stress_feature_users": "subject_id STRING, enrolled_at TIMESTAMP",
    "feature_uptake": "subject_id STRING, feature STRING",
    "job_log": """
        job_id STRING, user_email STRING, query STRING, creation_time TIMESTAMP, start_time TIMESTAMP,
        end_time TIMESTAMP, total_slot_ms BIGINT, total_bytes_processed BIGINT, total_bytes_billed BIGINT,
        cache_hit BOOLEAN, statement_type STRING, job_type STRING, state STRING, error_result STRING""",
    "table_stats": """
        table_name STRING, table_type STRING, row_count BIGINT, size_bytes BIGINT, partitioning_type STRING,
        require_partition_filter BOOLEAN, clustering_ordinal_positions ARRAY<INT>""",
}
