SELECT timezone('UTC', measurement_timestamp)::DATE AS measurement_date, subject_id, session_type, signal_type,
    count(*) AS measurement_count, avg(value) AS avg_value,
    nullif(count(*) FILTER (loaded_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'), 0) AS previous_count
FROM measurements
WHERE measurement_date >= DATE '2024-11-23'
GROUP BY ALL
