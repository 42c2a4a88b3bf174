-- uses: load_sensor_files
WITH fact AS (
    SELECT session_id, count(*) FILTER (stored) AS earlier, count(*) AS total, count(DISTINCT measurement_id) AS ids
    FROM (
        SELECT session_id, measurement_id, true AS stored FROM measurements
        UNION ALL
        SELECT session_id, measurement_id, false FROM load_sensor_files
    )
    GROUP BY 1
), register AS (
    SELECT session_id, count(*) AS entries, sum(duration_minutes) AS registered_minutes
    FROM (
        SELECT session_id, duration_minutes FROM dim_sessions
        UNION ALL
        SELECT session_id, (epoch_us(max(measurement_timestamp)) - epoch_us(min(measurement_timestamp))) / 6e7
        FROM load_sensor_files GROUP BY 1
    )
    GROUP BY 1
)
SELECT session_id, ifnull(earlier, 0) AS rows_before, ifnull(total, 0) AS rows_after, ifnull(ids, 0) AS distinct_ids,
    ifnull(entries, 0) AS register_rows, registered_minutes
FROM fact FULL JOIN register USING (session_id)
