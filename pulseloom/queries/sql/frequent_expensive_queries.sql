-- uses: select_jobs
SELECT query, count(*) AS run_count, count(DISTINCT user_email) AS user_count,
    ifnull(sum(total_bytes_billed), 0) / 2 ** 40 AS tb_billed, 6.25 * tb_billed AS estimated_cost_usd,
    avg((cache_hit IS TRUE)::INT) AS cache_hit_rate, max(creation_time) AS last_run
FROM select_jobs
WHERE creation_time >= TIMESTAMPTZ '2025-01-22 00:00:00+00' AND query IS NOT NULL
GROUP BY query
HAVING run_count > 1
