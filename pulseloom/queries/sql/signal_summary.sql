-- uses: sensor_headers, sensor_file_status, file_fields
SELECT session_type, subject_id, signal AS signal_type, sample_rate_hz, count(line_no) AS total_samples,
    count(line_no) / sample_rate_hz / 60 AS duration_minutes, avg(number) AS mean_value,
    stddev_samp(number) AS stddev_value, min(number) AS min_value, max(number) AS max_value
FROM sensor_headers
NATURAL JOIN sensor_file_status
NATURAL LEFT JOIN (FROM file_fields WHERE line_no > 2 AND field_no = 1)
WHERE status = 'OK' AND signal IN ('BVP', 'EDA', 'TEMP', 'HR')
GROUP BY 1, 2, 3, 4
