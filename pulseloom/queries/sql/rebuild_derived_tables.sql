-- uses: hrv_metrics, stress_indicators, exercise_zones, session_zone_summary, recovery_time, stress_patterns
-- uses: user_segments, cohort_comparison, session_performance, data_quality_report
SELECT 'derived_hrv_metrics' AS table_name, count(*) AS row_count, count(DISTINCT subject_id) AS subject_count
FROM hrv_metrics
UNION ALL SELECT 'derived_stress_indicators', count(*), count(DISTINCT subject_id) FROM stress_indicators
UNION ALL SELECT 'derived_exercise_zones', count(*), count(DISTINCT subject_id) FROM exercise_zones
UNION ALL SELECT 'session_zone_summary', count(*), count(DISTINCT subject_id) FROM session_zone_summary
UNION ALL SELECT 'analytics_recovery_time', count(*), count(DISTINCT subject_id) FROM recovery_time
UNION ALL SELECT 'analytics_stress_patterns', count(*), count(DISTINCT subject_id) FROM stress_patterns
UNION ALL SELECT 'analytics_user_segments', count(*), count(DISTINCT subject_id) FROM user_segments
UNION ALL SELECT 'analytics_cohort_comparison', count(*), NULL FROM cohort_comparison
UNION ALL SELECT 'analytics_session_performance', count(*), count(DISTINCT subject_id) FROM session_performance
UNION ALL SELECT 'vw_data_quality_report', count(*), count(DISTINCT subject_id) FROM data_quality_report
