-- uses: select_jobs
SELECT timezone('UTC', creation_time)::DATE AS query_date, count(*) AS query_count,
    sum(total_bytes_billed) / 2 ** 40 AS total_tb_billed, 6.25 * total_tb_billed AS estimated_cost_usd,
    avg(total_bytes_billed) / 2 ** 30 AS avg_gb_per_query, avg((cache_hit IS TRUE)::INT) AS cache_hit_rate
FROM select_jobs
WHERE query_date >= DATE '2025-01-22'
GROUP BY 1
