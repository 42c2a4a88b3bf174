-- uses: session_stage_metrics, stage_eda_and_movement
SELECT concat_ws('_', subject_id, session_type, stage_order) AS metric_id, subject_id,
    subject_id || '_' || session_type AS session_id, session_type, stage_order, stage_name, stage_start_time,
    stage_end_time, (epoch_us(stage_end_time) - epoch_us(stage_start_time)) // 1000000 AS duration_seconds,
    avg_hr, max_hr, min_hr, hr_std, hrv_sdnn, hrv_rmssd, hrv_pnn50, avg_eda, max_eda, eda_peaks_count, eda_auc,
    avg_temp, temp_change_from_baseline, total_movement_magnitude, avg_acceleration, stress_index,
    ['ZONE_0_RECOVERY', 'ZONE_1_EASY', 'ZONE_2_MODERATE', 'ZONE_3_HARD', 'ZONE_4_VERY_HARD', 'ZONE_5_MAXIMUM']
        [1 + list_sum([(avg_hr / nullif(220 - age, 0) >= b)::INT FOR b IN [0.5, 0.6, 0.7, 0.8, 0.9]])::INT]
        AS exertion_level,
    self_reported_stress
FROM session_stage_metrics NATURAL JOIN stage_eda_and_movement NATURAL LEFT JOIN dim_subjects
