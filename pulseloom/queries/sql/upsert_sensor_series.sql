-- uses: stream_sensor_load
SELECT session_id, signal_type,
    if(EXISTS (FROM measurements AS m WHERE m.session_id = d.session_id AND m.signal_type = d.signal_type),
        'REPLACED', 'INSERTED') AS action,
    * EXCLUDE (session_id, signal_type)
FROM stream_sensor_load AS d
UNION ALL
SELECT session_id, signal_type, 'KEPT', count(*), count(*) - count(value), min(measurement_timestamp),
    max(measurement_timestamp), avg(value)
FROM measurements ANTI JOIN stream_sensor_load USING (session_id, signal_type)
GROUP BY ALL
