-- The jobs that count as queries.
FROM job_log WHERE (statement_type, job_type) = ('SELECT', 'QUERY')
