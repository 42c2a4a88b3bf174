-- uses: select_jobs
SELECT month_start, count(*) AS query_count, ifnull(sum(total_bytes_billed), 0) / 2 ** 40 AS tb_billed,
    if(tb_billed >= 1, 'ALERT', if(tb_billed >= 0.8, 'WARNING', 'HEALTHY')) AS status,
    min(creation_time) FILTER (so_far >= 0.8) AS warning_at, min(creation_time) FILTER (so_far >= 1) AS alert_at
FROM (
    SELECT *, sum(total_bytes_billed) OVER (PARTITION BY month_start ORDER BY creation_time) / 2 ** 40 AS so_far
    FROM (SELECT *, date_trunc('month', timezone('UTC', creation_time))::DATE AS month_start FROM select_jobs)
)
GROUP BY month_start
