-- uses: exercise_zones
SELECT subject_id, session_id, session_type, estimated_max_hr, max(current_hr) AS peak_hr,
    max(hr_percentage) AS peak_hr_pct, max(measurement_timestamp) AS peak_time
FROM exercise_zones
WHERE effort_points_per_minute >= 5
GROUP BY ALL
