-- uses: stress_timeline
SELECT responses.*, age, gender, cohort,
    coalesce(
        if(early_stress_response > 0.5, 'FAST_REACTOR', NULL),
        if(max_stress_index > 0.7, 'HIGH_REACTOR', NULL),
        if(stress_variability > 0.3, 'VARIABLE_REACTOR', NULL),
        if(late_session_stress < 0.7 * avg_stress_index, 'GOOD_RECOVERER', 'MODERATE_REACTOR')
    ) AS stress_profile_type
FROM (
    SELECT subject_id, avg(stress_index) AS avg_stress_index, max(stress_index) AS max_stress_index,
        stddev_samp(stress_index) AS stress_variability, max(eda_change_pct) AS max_eda_spike,
        max(hr_change_pct) AS max_hr_spike, max(temp_delta_celsius) AS max_temp_rise,
        first(minutes_into_session ORDER BY stress_index DESC, minutes_into_session)
            FILTER (stress_index IS NOT NULL) AS time_to_peak_stress_min,
        max(stress_index) FILTER (minutes_into_session <= 5) AS early_stress_response,
        avg(stress_index) FILTER (session_phase = 'LATE') AS late_session_stress,
        100 * avg((stress_state = 'STRESSED')::INT) AS pct_time_stressed
    FROM stress_timeline
    GROUP BY ALL
) AS responses
JOIN dim_subjects USING (subject_id)
