-- uses: stress_indicators
SELECT subject_id, session_id, session_type, time_window, stress_index, eda_change_pct, hr_change_pct
FROM stress_indicators
WHERE stress_state = 'STRESSED'
ORDER BY stress_index DESC NULLS LAST, 1, 2, 3, 4
LIMIT 10
