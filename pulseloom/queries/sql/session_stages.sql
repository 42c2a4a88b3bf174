SELECT subject_id, session_type, stage_order, stage_name, stage_start_time, stage_end_time,
    (epoch_us(stage_end_time) - epoch_us(stage_start_time)) // 1000000 AS duration_seconds,
    expected_duration_seconds, duration_seconds - expected_duration_seconds AS overrun_seconds
FROM (
    SELECT subject_id, session_type, if(subject_id ^@ 'S', 'V1', 'V2') AS protocol_version,
        row_number() OVER presses AS stage_order, marker_time AS stage_start_time,
        lead(marker_time) OVER presses AS stage_end_time
    FROM (SELECT DISTINCT * FROM markers WHERE marker_time IS NOT NULL)
    WINDOW presses AS (PARTITION BY subject_id, session_type ORDER BY marker_time)
    QUALIFY stage_end_time IS NOT NULL
)
NATURAL LEFT JOIN (
    SELECT DISTINCT ON (session_type, protocol_version, stage_order) * FROM protocol_stages ORDER BY stage_id
)
