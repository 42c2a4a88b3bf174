-- uses: valid_measurements
SELECT session_id, signal_type,
    lag(measurement_timestamp) OVER (PARTITION BY session_id, signal_type ORDER BY measurement_timestamp)
        AS gap_start,
    measurement_timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM valid_measurements
WHERE value IS NOT NULL
QUALIFY gap_seconds > 60
