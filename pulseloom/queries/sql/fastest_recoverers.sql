-- uses: recovery_time
SELECT subject_id, avg(time_to_50pct_recovery_min) AS avg_recovery
FROM recovery_time
GROUP BY subject_id
ORDER BY round(avg_recovery, 9) NULLS LAST, subject_id
LIMIT 5
