SELECT 'S01' AS subject_id, count(*) AS total_count,
    count(*) FILTER (measurement_timestamp >= TIMESTAMPTZ '2025-02-14 00:00:00+00') AS recent_count
FROM measurements
WHERE measurements.subject_id = 'S01'
