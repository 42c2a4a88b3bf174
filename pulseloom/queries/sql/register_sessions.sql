-- uses: file_samples, session_admission
SELECT session_id, subject_id, session_type, if(subject_id ^@ 'S', 'V1', 'V2') AS protocol_version,
    timezone('UTC', min(measurement_timestamp))::DATE AS session_date,
    min(measurement_timestamp) AS session_start_time, max(measurement_timestamp) AS session_end_time,
    (epoch_us(session_end_time) - epoch_us(session_start_time)) / 6e7 AS duration_minutes,
    issue AS data_quality_notes
FROM file_samples NATURAL JOIN session_admission
WHERE lenient_decision = 'LOAD'
GROUP BY session_id, subject_id, session_type, issue
