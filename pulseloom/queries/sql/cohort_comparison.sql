-- uses: cohort_coverage, stress_indicators, hrv_metrics
SELECT *, if(cohort = 'V2', 'IMPROVED_PROTOCOL', 'ORIGINAL_PROTOCOL') AS protocol_version
FROM cohort_coverage
NATURAL LEFT JOIN (
    SELECT cohort,
        round(avg(stress_index)::DECIMAL(38, 12), 3)::DOUBLE AS avg_stress_index,
        round(stddev_samp(stress_index)::DECIMAL(38, 12), 3)::DOUBLE AS stress_variability,
        round((100 * avg(eda_change_pct))::DECIMAL(38, 12), 1)::DOUBLE AS avg_eda_response_pct,
        round((100 * avg(hr_change_pct))::DECIMAL(38, 12), 1)::DOUBLE AS avg_hr_response_pct
    FROM stress_indicators NATURAL JOIN dim_subjects GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT cohort,
        round(avg(rmssd)::DECIMAL(38, 12), 1)::DOUBLE AS avg_rmssd,
        round(avg(sdnn)::DECIMAL(38, 12), 1)::DOUBLE AS avg_sdnn,
        round((100 * avg((rmssd >= 30)::INT))::DECIMAL(38, 12), 1)::DOUBLE AS pct_good_recovery
    FROM hrv_metrics NATURAL JOIN dim_subjects GROUP BY ALL
)
