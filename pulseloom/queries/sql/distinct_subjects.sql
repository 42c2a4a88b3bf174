SELECT count(DISTINCT subject_id) AS subjects
FROM measurements
WHERE measurement_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
