-- uses: select_jobs
WITH days AS (
    SELECT timezone('UTC', creation_time)::DATE AS query_date, count(*) AS query_count,
        sum(ifnull(total_bytes_billed, 0)) / 2 ** 40 AS tb_billed,
        first(job_id ORDER BY ifnull(total_bytes_billed, 0) DESC, job_id) AS top_job_id
    FROM select_jobs
    GROUP BY 1
), baselines AS (
    SELECT day.query_date, avg(ifnull(earlier.tb_billed, 0)) AS baseline_tb,
        stddev_samp(ifnull(earlier.tb_billed, 0)) AS baseline_stddev_tb
    FROM (SELECT query_date, unnest(range(1, 31))::INT AS back FROM days) AS day
    LEFT JOIN days AS earlier ON earlier.query_date = day.query_date - back
    WHERE day.query_date - 30 >= (SELECT min(query_date) FROM days)
    GROUP BY 1
)
SELECT query_date, query_count, tb_billed, baseline_tb, baseline_stddev_tb,
    abs(tb_billed - baseline_tb) > 3 * baseline_stddev_tb AS is_anomaly, top_job_id
FROM days LEFT JOIN baselines USING (query_date)
