-- uses: user_segments
SELECT user_segment, count(*) AS users,
    round(avg(age)::DECIMAL(38, 12), 1)::DOUBLE AS avg_age,
    round(avg(total_meps)::DECIMAL(38, 12), 1)::DOUBLE AS avg_meps,
    round(avg(avg_stress_level)::DECIMAL(38, 12), 2)::DOUBLE AS avg_stress,
    round((100 * avg(pct_good_recovery))::DECIMAL(38, 12), 1)::DOUBLE AS pct_good_recovery
FROM user_segments
GROUP BY ALL
