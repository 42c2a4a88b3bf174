-- uses: minute_signals
SELECT subject_id, avg(avg_eda) AS baseline_eda, avg(avg_temp) AS baseline_temp, avg(avg_hr) AS baseline_hr,
    stddev_samp(avg_hr) AS baseline_hr_std
FROM minute_signals
JOIN (SELECT session_id, min(session_start_time) AS began FROM dim_sessions GROUP BY ALL) USING (session_id)
WHERE time_window < began + INTERVAL 4 MINUTE
GROUP BY ALL
HAVING count(avg_eda) > 0
