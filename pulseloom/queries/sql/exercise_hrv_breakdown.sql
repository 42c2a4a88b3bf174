-- uses: hrv_metrics
SELECT subject_id, hrv_category, recovery_status, avg(rmssd) AS avg_rmssd
FROM hrv_metrics
WHERE session_type IN ('AEROBIC', 'ANAEROBIC')
GROUP BY ALL
