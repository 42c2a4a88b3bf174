-- uses: session_performance
SELECT subject_id, sum(total_meps) AS lifetime_meps FROM session_performance GROUP BY ALL
