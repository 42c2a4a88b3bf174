-- uses: session_files, file_fields
SELECT session_type, subject_id, line_no AS event_number, instant AS marker_time,
    (epoch_us(instant) - min(epoch_us(instant)) OVER tag_file) / 1e6 AS seconds_from_start,
    seconds_from_start / 60 AS minutes_from_start
FROM session_files NATURAL JOIN file_fields
WHERE file_name = 'tags.csv'
WINDOW tag_file AS (PARTITION BY path)
QUALIFY bool_and(instant IS NOT NULL AND field_no = 1) OVER tag_file
