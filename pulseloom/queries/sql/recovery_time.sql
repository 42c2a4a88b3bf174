-- uses: recovery_timeline
SELECT subject_id, session_id, session_type, peak_hr, peak_hr_pct,
    min(seconds_since_peak) FILTER (recovery_pct >= 25) / 60 AS time_to_25pct_recovery_min,
    min(seconds_since_peak) FILTER (recovery_pct >= 50) / 60 AS time_to_50pct_recovery_min,
    min(seconds_since_peak) FILTER (recovery_pct >= 75) / 60 AS time_to_75pct_recovery_min,
    min(seconds_since_peak) FILTER (recovery_status = 'RECOVERED') / 60 AS time_to_full_recovery_min,
    max(recovery_pct) / nullif(max(seconds_since_peak) / 60, 0) AS avg_recovery_rate_pct_per_min
FROM recovery_timeline
GROUP BY ALL
