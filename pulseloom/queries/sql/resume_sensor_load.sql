-- uses: load_sensor_files
SELECT session_id,
    CASE WHEN offered IS NULL THEN 'KEPT' WHEN entries > 0 THEN 'SKIPPED' WHEN stored > 0 THEN 'REPAIRED'
        ELSE 'LOADED' END AS action,
    ifnull(stored, 0) AS rows_before,
    if(action IN ('KEPT', 'SKIPPED'), rows_before, offered) AS rows_after,
    if(action IN ('KEPT', 'SKIPPED'), ifnull(entries, 0), 1) AS register_rows
FROM (SELECT session_id, count(*) AS stored FROM measurements GROUP BY ALL)
FULL JOIN (SELECT session_id, count(*) AS offered FROM load_sensor_files GROUP BY ALL) USING (session_id)
LEFT JOIN (SELECT session_id, count(*) AS entries FROM dim_sessions GROUP BY ALL) USING (session_id)
