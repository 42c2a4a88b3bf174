SELECT subject_id, measurement_timestamp, signal_type, value
FROM measurements
WHERE measurement_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND (subject_id, session_type, signal_type) = ('S01', 'STRESS', 'HR')
