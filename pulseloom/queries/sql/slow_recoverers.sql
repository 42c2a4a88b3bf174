-- uses: recovery_time
SELECT subject_id, avg(time_to_50pct_recovery_min) AS avg_time_to_50pct_min
FROM recovery_time
GROUP BY ALL
HAVING avg_time_to_50pct_min > 10
