-- uses: hrv_metrics
FROM hrv_metrics
