SELECT session_type, count(DISTINCT subject_id) AS subjects, count(*) AS measurements
FROM measurements
WHERE measurement_timestamp >= TIMESTAMPTZ '2025-01-22 00:00:00+00'
GROUP BY ALL
