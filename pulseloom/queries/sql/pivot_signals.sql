SELECT session_id, measurement_timestamp, max(value) FILTER (signal_type = 'HR') AS hr,
    max(value) FILTER (signal_type = 'EDA') AS eda
FROM measurements
WHERE signal_type IN ('HR', 'EDA') AND measurement_timestamp >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
GROUP BY ALL
