-- uses: valid_measurements
-- A zone is counted down from the top by the number of bounds that lie above the sample.
SELECT * EXCLUDE (points),
    ['ZONE_0_RECOVERY', 'ZONE_1_EASY', 'ZONE_2_MODERATE', 'ZONE_3_HARD', 'ZONE_4_VERY_HARD', 'ZONE_5_MAXIMUM']
        [points] AS training_zone,
    points AS effort_points_per_minute,
    ['AEROBIC_LOW', 'AEROBIC_MODERATE', 'AEROBIC_HIGH', 'ANAEROBIC']
        [4 - len([b FOR b IN [70, 85, 90] IF hr_percentage < b])] AS metabolic_zone
FROM (
    SELECT *, (100 * current_hr) / nullif(estimated_max_hr, 0) AS hr_percentage,
        6 - len([b FOR b IN [0.5, 0.6, 0.7, 0.8, 0.9] IF current_hr / nullif(estimated_max_hr, 0) < b]) AS points
    FROM (
        SELECT subject_id, session_id, session_type, measurement_timestamp, value AS current_hr,
            220 - age AS estimated_max_hr, age
        FROM valid_measurements JOIN dim_subjects USING (subject_id)
        WHERE signal_type = 'HR' AND session_type IN ('AEROBIC', 'ANAEROBIC') AND value BETWEEN 40 AND 220
    )
)
