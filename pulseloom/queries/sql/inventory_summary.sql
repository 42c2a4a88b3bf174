-- uses: dataset_inventory
SELECT session_type, count(*) AS folders, count(*) FILTER (quality = 'GOOD') AS good,
    count(*) FILTER (quality = 'PROBLEMATIC') AS problematic,
    count(*) FILTER (quality = 'INCOMPLETE') AS incomplete, sum(total_size_mb) AS total_size_mb
FROM dataset_inventory
GROUP BY ALL
