-- uses: subject_profiles
SELECT subject_id,
    concat_ws(
        ', ',
        if(avg_stress_level > 0.4, 'Stress Tracking', NULL),
        if(avg_rmssd < 25, 'Recovery Coach', NULL),
        if(total_meps > 200, 'Performance Analytics', NULL),
        if(avg_aerobic_hr < 120, 'Beginner Programs', NULL),
        if(pct_low_hrv > 0.3, 'HRV Training', NULL)
    ) AS recommended_features
FROM subject_profiles
