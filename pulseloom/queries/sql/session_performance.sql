-- uses: valid_measurements, session_zone_summary, stress_indicators, hrv_metrics
SELECT s.*, age, gender, 220 - age AS estimated_max_hr,
    round(mean_hr::DECIMAL(38, 12), 1)::DOUBLE AS avg_hr,
    round(top_hr::DECIMAL(38, 12), 1)::DOUBLE AS max_hr,
    round((100 * top_hr / nullif(estimated_max_hr, 0))::DECIMAL(38, 12), 1)::DOUBLE AS max_hr_pct,
    round(hr_spread::DECIMAL(38, 12), 1)::DOUBLE AS hr_variability,
    ifnull(points, 0) AS total_meps, ifnull(all_minutes, 0) AS active_minutes,
    ifnull(top_minutes, 0) AS max_zone_minutes,
    round(mean_index::DECIMAL(38, 12), 3)::DOUBLE AS avg_stress_index,
    round(top_index::DECIMAL(38, 12), 3)::DOUBLE AS peak_stress_index,
    round((100 * stressed_share)::DECIMAL(38, 12), 1)::DOUBLE AS pct_time_stressed,
    round(mean_rmssd::DECIMAL(38, 12), 1)::DOUBLE AS avg_rmssd,
    round(mean_sdnn::DECIMAL(38, 12), 1)::DOUBLE AS avg_sdnn,
    CASE
        WHEN session_type = 'STRESS' THEN 100 - 100 * ifnull(mean_index, 0)
        WHEN session_type IN ('AEROBIC', 'ANAEROBIC') AND max_hr_pct IS NOT NULL
            THEN least(100, (total_meps + 100 * top_hr / estimated_max_hr) / 2)
    END AS performance_score
FROM (
    SELECT session_id, subject_id, session_type, min(session_date) AS session_date,
        max(duration_minutes) AS duration_minutes
    FROM dim_sessions GROUP BY ALL
) AS s
NATURAL JOIN dim_subjects
NATURAL LEFT JOIN (
    SELECT session_id, subject_id, session_type,
        avg(value) AS mean_hr, max(value) AS top_hr, stddev_samp(value) AS hr_spread
    FROM valid_measurements WHERE signal_type = 'HR' GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT session_id, subject_id, session_type,
        sum(total_effort_points) AS points, sum(minutes_in_zone) AS all_minutes,
        sum(minutes_in_zone) FILTER (training_zone = 'ZONE_5_MAXIMUM') AS top_minutes
    FROM session_zone_summary GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT session_id, subject_id, session_type,
        avg(stress_index) AS mean_index, max(stress_index) AS top_index,
        avg((stress_state = 'STRESSED')::INT) AS stressed_share
    FROM stress_indicators GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT session_id, subject_id, session_type,
        avg(rmssd) AS mean_rmssd, avg(sdnn) AS mean_sdnn
    FROM hrv_metrics GROUP BY ALL
)
