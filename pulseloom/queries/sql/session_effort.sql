-- uses: session_zone_summary
SELECT session_id, sum(total_effort_points) AS total_meps, sum(minutes_in_zone) AS total_minutes
FROM session_zone_summary
GROUP BY ALL
