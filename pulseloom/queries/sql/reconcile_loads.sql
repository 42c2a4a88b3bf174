SELECT session_id, ifnull(n, 0)::BIGINT AS fact_rows, ifnull(ids, 0) AS distinct_ids,
    ifnull(conflicts, 0) AS conflicting_ids, ifnull(entries, 0) AS register_rows,
    session_id IN (
        SELECT session_id FROM measurements ANTI JOIN dim_subjects USING (subject_id)
        UNION SELECT session_id FROM dim_sessions ANTI JOIN dim_subjects USING (subject_id)
    ) AS unknown_subject,
    CASE WHEN n IS NULL THEN 'NO_DATA' WHEN entries IS NULL THEN 'UNREGISTERED' WHEN n > ids THEN 'REPEATED'
        ELSE 'OK' END AS status
FROM (
    SELECT session_id, sum(copies) AS n, count(*) AS ids, count(*) FILTER (versions > 1) AS conflicts
    FROM (
        SELECT session_id, measurement_id, count(*) AS copies, count(DISTINCT [value]) AS versions
        FROM measurements GROUP BY ALL
    )
    GROUP BY ALL
)
FULL JOIN (SELECT session_id, count(*) AS entries FROM dim_sessions GROUP BY ALL) USING (session_id)
