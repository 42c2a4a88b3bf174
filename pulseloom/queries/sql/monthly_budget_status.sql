-- uses: select_jobs
SELECT count(*) AS query_count, ifnull(sum(total_bytes_billed), 0) / 2 ** 40 AS tb_billed,
    6.25 * tb_billed AS estimated_cost, 100 * tb_billed AS quota_used_pct,
    greatest(1 - tb_billed, 0) AS remaining_tb,
    if(tb_billed >= 1, 'ALERT', if(tb_billed >= 0.8, 'WARNING', 'HEALTHY')) AS status
FROM select_jobs
WHERE creation_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
