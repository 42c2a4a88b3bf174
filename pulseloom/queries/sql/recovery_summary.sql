-- uses: recovery_time
SELECT session_type, count(DISTINCT subject_id) AS subjects,
    round(avg(peak_hr)::DECIMAL(38, 12), 1)::DOUBLE AS avg_peak_hr,
    round(avg(time_to_50pct_recovery_min)::DECIMAL(38, 12), 1)::DOUBLE AS avg_time_to_50pct_min,
    round(avg(time_to_75pct_recovery_min)::DECIMAL(38, 12), 1)::DOUBLE AS avg_time_to_75pct_min,
    round(avg(avg_recovery_rate_pct_per_min)::DECIMAL(38, 12), 2)::DOUBLE AS avg_recovery_rate
FROM recovery_time
WHERE time_to_50pct_recovery_min IS NOT NULL
GROUP BY ALL
