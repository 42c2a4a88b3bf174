-- uses: minute_signals, subject_baselines
SELECT * EXCLUDE (baseline_hr_std),
    (avg_eda - baseline_eda) / nullif(baseline_eda, 0) AS eda_change_pct,
    (avg_hr - baseline_hr) / nullif(baseline_hr, 0) AS hr_change_pct,
    avg_temp - baseline_temp AS temp_delta_celsius,
    0.4 * eda_change_pct + 0.3 * hr_change_pct + 0.2 * temp_delta_celsius / 2 + 0.1 * (1 - hr_std / 100)
        AS stress_index,
    if(eda_change_pct > 0.2 OR hr_change_pct > 0.15, 'STRESSED', 'CALM') AS stress_state
FROM minute_signals JOIN subject_baselines USING (subject_id)
