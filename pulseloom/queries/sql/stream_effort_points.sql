-- uses: exercise_zones
SELECT subject_id, session_id, session_type, count(*) OVER whole AS active_seconds,
    sum(effort_points_per_minute) OVER whole / 60 AS total_meps, measurement_timestamp AS last_sample_time,
    current_hr, training_zone
FROM exercise_zones
WINDOW whole AS (PARTITION BY subject_id, session_id, session_type)
QUALIFY row_number() OVER (whole ORDER BY measurement_timestamp DESC, current_hr DESC) = 1
