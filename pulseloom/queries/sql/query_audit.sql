-- uses: select_jobs
SELECT creation_time, job_id, user_email, query,
    round((total_slot_ms / 1000)::DECIMAL(38, 12), 2)::DOUBLE AS total_slot_seconds,
    round((total_bytes_processed / 2 ** 30)::DECIMAL(38, 12), 2)::DOUBLE AS gb_processed,
    round((total_bytes_billed / 2 ** 30)::DECIMAL(38, 12), 2)::DOUBLE AS gb_billed,
    round((total_bytes_billed / 2 ** 40 * 6.25)::DECIMAL(38, 12), 4)::DOUBLE AS estimated_cost_usd,
    (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS execution_time_sec,
    total_bytes_billed / nullif(total_bytes_processed, 0) AS billing_efficiency,
    if(total_bytes_billed > 2 ** 40, 'EXPENSIVE', if(total_bytes_billed > 100 * 2 ** 30, 'MODERATE', 'EFFICIENT'))
        AS cost_flag,
    if(cache_hit, 'Cache Hit', 'No Cache') AS cache_status
FROM select_jobs
WHERE creation_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00' AND state = 'DONE' AND error_result IS NULL
ORDER BY total_bytes_billed DESC NULLS LAST, job_id
LIMIT 20
