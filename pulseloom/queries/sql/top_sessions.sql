-- uses: session_performance
SELECT session_id, subject_id, session_type, session_date, total_meps, max_hr_pct,
    round(p.performance_score::DECIMAL(38, 12), 1)::DOUBLE AS performance_score
FROM session_performance AS p
WHERE p.performance_score IS NOT NULL
ORDER BY 7 DESC, 1, 2, 3
LIMIT 10
