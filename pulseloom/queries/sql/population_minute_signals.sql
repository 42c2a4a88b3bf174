SELECT date_trunc('minute', measurement_timestamp) AS time_window,
    avg(value) FILTER (signal_type = 'EDA') AS avg_eda, avg(value) FILTER (signal_type = 'HR') AS avg_hr,
    avg(value) FILTER (signal_type = 'TEMP') AS avg_temp
FROM measurements
GROUP BY ALL
