-- uses: valid_measurements
SELECT cohort, count(DISTINCT subject_id) AS unique_subjects, count(DISTINCT session_id) AS total_sessions,
    round(count(*) / unique_subjects) AS avg_measurements_per_subject,
    round(avg(span // 60000000)::DECIMAL(38, 12), 1)::DOUBLE AS avg_session_duration_min,
    round((100 * avg((signal_type = 'HR')::INT))::DECIMAL(38, 12), 1)::DOUBLE AS hr_coverage_pct,
    round((100 * avg((signal_type = 'EDA')::INT))::DECIMAL(38, 12), 1)::DOUBLE AS eda_coverage_pct
FROM (
    SELECT *, max(epoch_us(measurement_timestamp)) OVER s - min(epoch_us(measurement_timestamp)) OVER s AS span
    FROM valid_measurements JOIN dim_subjects USING (subject_id)
    WINDOW s AS (PARTITION BY session_id)
)
GROUP BY cohort
