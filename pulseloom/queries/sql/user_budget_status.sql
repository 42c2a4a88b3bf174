-- uses: select_jobs
SELECT user_email, count(*) AS query_count, ifnull(sum(total_bytes_billed), 0) / 2 ** 40 AS tb_billed,
    6.25 * tb_billed AS estimated_cost, 1000 * tb_billed AS quota_used_pct,
    greatest(0.1 - tb_billed, 0) AS remaining_tb,
    if(tb_billed >= 0.1, 'ALERT', if(tb_billed >= 0.08, 'WARNING', 'HEALTHY')) AS status
FROM select_jobs
WHERE creation_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
GROUP BY user_email
