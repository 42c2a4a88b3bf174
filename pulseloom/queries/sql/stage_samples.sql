-- uses: session_stages, valid_measurements
SELECT subject_id, session_type, stage_order, measurement_timestamp, signal_type, value
FROM session_stages JOIN valid_measurements USING (subject_id, session_type)
WHERE measurement_timestamp >= stage_start_time AND measurement_timestamp < stage_end_time
