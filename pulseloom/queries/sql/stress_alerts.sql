-- uses: stress_indicators
SELECT subject_id, session_id, session_type, min(time_window) AS alert_start,
    max(time_window) + INTERVAL 1 MINUTE AS alert_end, count(*) AS stressed_minutes,
    max(stress_index) AS peak_stress_index
FROM (
    SELECT *, epoch(time_window) / 60
        - row_number() OVER (PARTITION BY subject_id, session_id, session_type ORDER BY time_window) AS run
    FROM stress_indicators
    WHERE stress_state = 'STRESSED'
)
GROUP BY subject_id, session_id, session_type, run
