-- uses: load_sensor_files
SELECT session_id, signal_type, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(measurement_timestamp) AS first_measurement, max(measurement_timestamp) AS last_measurement,
    avg(value) AS avg_value
FROM load_sensor_files
GROUP BY ALL
