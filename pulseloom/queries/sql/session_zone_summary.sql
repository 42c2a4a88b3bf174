-- uses: exercise_zones
SELECT subject_id, session_id, session_type, training_zone, count(*) AS seconds_in_zone,
    round(seconds_in_zone / 60, 2) AS minutes_in_zone, sum(effort_points_per_minute) / 60 AS total_effort_points,
    avg(current_hr) AS avg_hr_in_zone, avg(hr_percentage) AS avg_hr_pct_in_zone
FROM exercise_zones
GROUP BY 1, 2, 3, 4
