-- uses: session_zone_summary, hrv_metrics, stress_indicators
FROM (SELECT subject_id FROM dim_subjects)
NATURAL LEFT JOIN (
    SELECT subject_id, avg(avg_hr_in_zone) AS avg_aerobic_hr, max(avg_hr_pct_in_zone) AS max_aerobic_intensity,
        sum(minutes_in_zone::DECIMAL(18, 2))::DOUBLE AS total_aerobic_minutes
    FROM session_zone_summary WHERE session_type = 'AEROBIC' GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, avg(avg_hr_in_zone) AS avg_anaerobic_hr,
        max(avg_hr_pct_in_zone) AS max_anaerobic_intensity,
        sum(minutes_in_zone::DECIMAL(18, 2))::DOUBLE AS total_anaerobic_minutes
    FROM session_zone_summary WHERE session_type = 'ANAEROBIC' GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, sum(round(total_effort_points * 60)) / 60 AS total_meps
    FROM session_zone_summary GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, avg(rmssd) AS avg_rmssd, avg(sdnn) AS avg_sdnn,
        avg((rmssd >= 30)::INT) AS pct_good_recovery, avg((sdnn < 50)::INT) AS pct_low_hrv
    FROM hrv_metrics GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, avg(stress_index) AS avg_stress_level,
        avg((stress_state = 'STRESSED')::INT) AS pct_time_stressed
    FROM stress_indicators WHERE session_type = 'STRESS' GROUP BY ALL
)
