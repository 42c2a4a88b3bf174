SELECT 'dim_subjects' AS table_name, count(*) AS row_count,
    count(DISTINCT date_trunc('month', enrollment_date)) AS period_count
FROM dim_subjects
UNION ALL SELECT 'dim_sessions', count(*), count(DISTINCT session_date) FROM dim_sessions
UNION ALL SELECT 'dim_protocol_stages', count(*), 0 FROM protocol_stages
UNION ALL SELECT 'dim_signal_types', 8, 0
UNION ALL SELECT 'fact_session_metrics', 0, 0
UNION ALL
SELECT 'fact_physiological_measurements', count(*), count(DISTINCT timezone('UTC', measurement_timestamp)::DATE)
FROM measurements
