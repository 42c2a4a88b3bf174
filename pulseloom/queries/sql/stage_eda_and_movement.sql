-- uses: session_stages, stage_samples
WITH instants AS (
    SELECT subject_id, session_type, stage_order, epoch_us(measurement_timestamp) AS micros, signal_type,
        max(value) AS level
    FROM stage_samples WHERE value IS NOT NULL GROUP BY ALL
), curve AS (
    SELECT *, lag(level) OVER stage AS earlier, lead(level) OVER stage AS later,
        (micros - lag(micros) OVER stage) / 1e6 AS seconds
    FROM instants WHERE signal_type = 'EDA'
    WINDOW stage AS (PARTITION BY subject_id, session_type, stage_order ORDER BY micros)
), rises AS (
    SELECT *, level - last_value(if(level > earlier, NULL, level) IGNORE NULLS)
        OVER (PARTITION BY subject_id, session_type, stage_order ORDER BY micros) AS rise
    FROM curve
)
FROM (SELECT subject_id, session_type, stage_order FROM session_stages)
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, stage_order, ifnull(sum((level + earlier) / 2 * seconds), 0) AS eda_auc,
        count(*) FILTER (level >= later AND rise >= 0.05) AS eda_peaks_count
    FROM rises GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, stage_order, sum(magnitude) AS total_movement_magnitude,
        avg(magnitude) AS avg_acceleration
    FROM (
        SELECT subject_id, session_type, stage_order, micros, sqrt(sum(level * level)) AS magnitude
        FROM instants WHERE signal_type IN ('ACC_X', 'ACC_Y', 'ACC_Z') GROUP BY ALL HAVING count(*) = 3
    )
    GROUP BY ALL
)
