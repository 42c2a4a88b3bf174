-- uses: session_stages, stage_samples, beat_pairs, subject_baselines, stress_indicators
SELECT subject_id, session_type, stage_order, stage_name, stage_start_time, stage_end_time, avg_hr, max_hr,
    min_hr, hr_std, hrv_sdnn, hrv_rmssd, hrv_pnn50, avg_eda, max_eda, avg_temp,
    avg_temp - baseline_temp AS temp_change_from_baseline, stress_index, self_reported_stress
FROM session_stages
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, stage_order,
        avg(value) FILTER (signal_type = 'HR') AS avg_hr, max(value) FILTER (signal_type = 'HR') AS max_hr,
        min(value) FILTER (signal_type = 'HR') AS min_hr,
        stddev_samp(value) FILTER (signal_type = 'HR') AS hr_std,
        avg(value) FILTER (signal_type = 'EDA') AS avg_eda, max(value) FILTER (signal_type = 'EDA') AS max_eda,
        avg(value) FILTER (signal_type = 'TEMP') AS avg_temp
    FROM stage_samples GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, stage_order, stddev_samp(ibi_ms) AS hrv_sdnn,
        sqrt(avg((ibi_ms - prev_ibi_ms) ** 2)) AS hrv_rmssd,
        100 * avg((abs(ibi_ms - prev_ibi_ms) > 50)::INT) AS hrv_pnn50
    FROM session_stages NATURAL JOIN beat_pairs
    WHERE measurement_timestamp >= stage_start_time AND measurement_timestamp < stage_end_time
    GROUP BY ALL HAVING count(*) >= 5
)
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, stage_order, avg(stress_index) AS stress_index
    FROM session_stages NATURAL JOIN stress_indicators
    WHERE time_window >= stage_start_time AND time_window < stage_end_time
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, 'STRESS' AS session_type, stage_name, max(self_reported_stress) AS self_reported_stress
    FROM stress_reports AS r WHERE r.self_reported_stress BETWEEN 1 AND 10 GROUP BY ALL
)
NATURAL LEFT JOIN subject_baselines
