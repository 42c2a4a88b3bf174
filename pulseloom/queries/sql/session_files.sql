-- The uploaded files that lie beneath a session folder.
SELECT *, unnest(regexp_extract(path, '(?s)^([^/]+)/([^/]+)/(.+)$', ['session_type', 'subject_id', 'file_name']))
FROM sensor_files
WHERE regexp_matches(path, '(?s)^(STRESS|AEROBIC|ANAEROBIC)/[^/]+/.')
