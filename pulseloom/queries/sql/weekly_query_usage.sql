SELECT created - dayofweek(created)::INT AS week_start, sum(total_bytes_billed) / 2 ** 30 AS gb_billed
FROM (SELECT *, timezone('UTC', creation_time)::DATE AS created FROM job_log)
WHERE created >= DATE '2024-11-23'
GROUP BY ALL
