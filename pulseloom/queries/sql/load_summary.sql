-- uses: session_admission, load_sensor_files
SELECT session_type, count(*) AS subjects_found, count(n) AS loaded, count(*) - count(n) AS skipped,
    ifnull(sum(n), 0)::BIGINT AS measurements
FROM session_admission
NATURAL LEFT JOIN (SELECT session_type, subject_id, count(*) AS n FROM load_sensor_files GROUP BY ALL)
GROUP BY ALL
