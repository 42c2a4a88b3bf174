SELECT job_id, creation_time, total_bytes_billed / 2 ** 30 AS gb_billed, query
FROM job_log
WHERE creation_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
ORDER BY total_bytes_billed DESC NULLS LAST, job_id
LIMIT 10
