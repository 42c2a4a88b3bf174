-- uses: stress_alerts
FROM stress_alerts
