-- uses: stress_indicators
SELECT subject_id, session_id, time_window, stress_index, stress_state, eda_change_pct, hr_change_pct,
    temp_delta_celsius,
    (epoch_us(time_window) - epoch_us(min(time_window) OVER (PARTITION BY session_id))) // 60000000
        AS minutes_into_session,
    ['EARLY', 'MIDDLE', 'LATE'][1 + least(minutes_into_session // 10, 2)] AS session_phase
FROM stress_indicators
QUALIFY session_type = 'STRESS'
