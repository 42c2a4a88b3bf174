-- uses: session_admission, scan_sensor_files, file_fields
SELECT session_type, subject_id, signal, ifnull(verdict, 'MISSING') AS status,
    if(verdict = 'OK', (lines - 2) * if(signal = 'ACC', 3, 1), 0) AS sample_count
FROM (
    SELECT session_type, subject_id, unnest(['BVP', 'EDA', 'TEMP', 'ACC', 'HR', 'IBI']) AS signal
    FROM session_admission
)
NATURAL LEFT JOIN (
    SELECT session_type, subject_id, signal, ifnull(max(line_no), 0) AS lines,
        epoch_us(max(instant) FILTER (line_no = 1 AND field_no = 1)) / 1e6 AS start_second,
        max(number) FILTER (line_no = 2 AND field_no = 1 AND signal <> 'IBI') AS rate,
        -- The seconds from the start back to the year 1, and on to the year 10000.
        -62135596800 - start_second AS least_offset, 253402300800 - start_second AS offset_limit,
        CASE
            WHEN lines < 2 THEN 'TOO_SHORT'
            WHEN count(instant) FILTER (line_no = 1 AND field_no = 1) = 0 THEN 'BAD_START'
            WHEN count(number) FILTER (line_no = 2 AND field_no = 1 AND (signal = 'IBI' OR number > 0)) = 0
                OR (lines - 3) / rate >= offset_limit
                THEN 'BAD_RATE'
            WHEN max(field_no) FILTER (line_no > 2) > max(field_no) FILTER (line_no = 1)
                OR bool_or(lower(text) NOT IN ('', 'nan') OR (signal = 'IBI' AND field_no = 1))
                    FILTER (line_no > 2 AND number IS NULL)
                OR min(number) FILTER (signal = 'IBI' AND line_no > 2 AND field_no = 1) < least_offset
                OR max(number) FILTER (signal = 'IBI' AND line_no > 2 AND field_no = 1) >= offset_limit
                THEN 'BAD_DATA'
            ELSE 'OK'
        END AS verdict
    FROM scan_sensor_files NATURAL LEFT JOIN file_fields
    GROUP BY 1, 2, 3
)
