-- uses: subject_profiles, recommended_features
SELECT subject_id, age, gender, bmi, cohort,
    coalesce(COLUMNS(['avg_aerobic_hr', 'total_aerobic_minutes', 'total_meps', 'avg_rmssd', 'pct_good_recovery',
        'avg_stress_level', 'pct_time_stressed']), 0),
    user_segment, features.recommended_features
FROM (
    SELECT *,
        coalesce(
            if(max_aerobic_intensity > 85 AND avg_rmssd > 30, 'ATHLETE', NULL),
            if(pct_low_hrv > 0.5 OR avg_rmssd < 20, 'RECOVERY_FOCUSED', NULL),
            if(avg_stress_level > 0.5 OR pct_time_stressed > 0.6, 'STRESS_MANAGEMENT', NULL),
            if(avg_aerobic_hr < 140 AND total_meps < 100, 'BEGINNER', NULL),
            if(total_aerobic_minutes > 20, 'ACTIVE', 'CASUAL')
        ) AS user_segment
    FROM subject_profiles
)
JOIN dim_subjects USING (subject_id)
JOIN recommended_features AS features USING (subject_id)
