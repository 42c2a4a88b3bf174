-- uses: stress_patterns
SELECT stress_profile_type, count(*) AS subject_count,
    round(avg(avg_stress_index)::DECIMAL(38, 12), 3)::DOUBLE AS avg_stress,
    round((100 * avg(max_eda_spike))::DECIMAL(38, 12), 1)::DOUBLE AS avg_max_eda_increase_pct,
    round(avg(pct_time_stressed)::DECIMAL(38, 12), 1)::DOUBLE AS avg_pct_time_stressed,
    round(avg(time_to_peak_stress_min)::DECIMAL(38, 12), 1)::DOUBLE AS avg_time_to_peak_min
FROM stress_patterns
GROUP BY ALL
