SELECT subject_id, session_id, measurement_timestamp, value AS hr, eda
FROM measurements
NATURAL JOIN (SELECT session_id, measurement_timestamp, value AS eda FROM measurements WHERE signal_type = 'EDA')
WHERE signal_type = 'HR'
