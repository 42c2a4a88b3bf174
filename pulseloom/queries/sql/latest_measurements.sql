SELECT * EXCLUDE (loaded_at)
FROM measurements
WHERE measurement_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY measurement_timestamp DESC, measurement_id, subject_id, session_id, signal_type, value NULLS LAST,
    session_type, data_quality_flag NULLS LAST
LIMIT 100
