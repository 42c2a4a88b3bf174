SELECT timezone('UTC', measurement_timestamp)::DATE AS measurement_date, subject_id, session_type, signal_type,
    count(*) AS measurement_count, avg(value) AS avg_value
FROM measurements
WHERE measurement_date >= DATE '2024-11-23'
GROUP BY ALL
