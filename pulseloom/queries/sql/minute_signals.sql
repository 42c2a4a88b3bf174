-- uses: valid_measurements
SELECT subject_id, session_id, session_type, date_trunc('minute', measurement_timestamp) AS time_window,
    avg(eda) AS avg_eda, avg(skin) AS avg_temp, avg(hr) AS avg_hr, stddev_samp(hr) AS hr_std,
    stddev_samp(eda) AS eda_std, max(eda) - min(eda) AS eda_range
FROM (
    SELECT *, if(signal_type = 'EDA', value, NULL) AS eda, if(signal_type = 'TEMP', value, NULL) AS skin,
        if(signal_type = 'HR', value, NULL) AS hr
    FROM valid_measurements
    WHERE signal_type IN ('EDA', 'TEMP', 'HR')
)
GROUP BY ALL
