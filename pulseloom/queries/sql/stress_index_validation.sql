-- uses: session_stage_metrics
SELECT protocol_version, count(*) AS stages, count(DISTINCT subject_id) AS subjects,
    avg(x) AS avg_stress_index, avg(y) AS avg_self_reported,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman_r
FROM (
    SELECT *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM (
        SELECT subject_id, stress_index AS x, self_reported_stress AS y,
            unnest([if(subject_id ^@ 'S', 'V1', 'V2'), 'ALL']) AS protocol_version
        FROM session_stage_metrics
        WHERE stress_index IS NOT NULL AND self_reported_stress IS NOT NULL
    )
    WINDOW by_x AS (PARTITION BY protocol_version ORDER BY x), by_y AS (PARTITION BY protocol_version ORDER BY y)
)
GROUP BY ALL
