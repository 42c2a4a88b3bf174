-- uses: scan_sensor_files, file_fields
SELECT path, session_type, subject_id, signal, max(instant) FILTER (line_no = 1 AND field_no = 1) AS start_time,
    max(number) FILTER (line_no = 2 AND field_no = 1 AND signal <> 'IBI') AS sample_rate_hz
FROM scan_sensor_files NATURAL LEFT JOIN file_fields
GROUP BY ALL
