-- uses: valid_measurements
SELECT subject_id, session_id, session_type, measurement_timestamp, value * 1000 AS ibi_ms,
    lag(value * 1000) OVER beats AS prev_ibi_ms
FROM valid_measurements
WHERE signal_type = 'IBI' AND value * 1000 BETWEEN 300 AND 2000
WINDOW beats AS (PARTITION BY subject_id, session_id ORDER BY measurement_timestamp, value)
QUALIFY prev_ibi_ms IS NOT NULL
