-- uses: exercise_zones, exercise_peaks
SELECT peaks.*, measurement_timestamp, current_hr,
    (epoch_us(measurement_timestamp) - epoch_us(peak_time)) // 1000000 AS seconds_since_peak,
    (100 * (peak_hr - current_hr)) / peak_hr AS recovery_pct,
    if(current_hr / nullif(estimated_max_hr, 0) < 0.6, 'RECOVERED', 'RECOVERING') AS recovery_status
FROM (SELECT * EXCLUDE (estimated_max_hr) FROM exercise_peaks) AS peaks
JOIN exercise_zones USING (subject_id, session_id, session_type)
WHERE measurement_timestamp >= peak_time
