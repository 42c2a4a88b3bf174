-- uses: sensor_headers, sensor_file_status, file_fields
-- The samples of every valid sensor file, whatever its folder's known issue.
SELECT concat_ws('_', subject_id, session_type, signal_type, i) AS measurement_id, subject_id,
    subject_id || '_' || session_type AS session_id,
    make_timestamptz(epoch_us(start_time) + round(1e6 * ifnull(i / sample_rate_hz, numbers[1]))::BIGINT)
        AS measurement_timestamp,
    signal_type, numbers[field_no] / steps AS value, session_type, 'VALID' AS data_quality_flag
FROM (
    SELECT path, line_no - 3 AS i, list(number ORDER BY field_no) AS numbers
    FROM file_fields WHERE line_no > 2 GROUP BY ALL
)
NATURAL JOIN sensor_headers
NATURAL JOIN sensor_file_status
NATURAL JOIN (
    VALUES ('BVP', 'BVP', 1, 1), ('EDA', 'EDA', 1, 1), ('TEMP', 'TEMP', 1, 1), ('ACC', 'ACC_X', 1, 64),
        ('ACC', 'ACC_Y', 2, 64), ('ACC', 'ACC_Z', 3, 64), ('HR', 'HR', 1, 1), ('IBI', 'IBI', 2, 1)
) AS layouts (signal, signal_type, field_no, steps)
WHERE status = 'OK'
