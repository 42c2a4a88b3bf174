-- uses: valid_measurements
SELECT session_id, signal_type, count(value) AS value_count, count(*) FILTER (value < low) AS below_count,
    count(*) FILTER (value > high) AS above_count,
    100 * (below_count + above_count) / nullif(value_count, 0) AS out_of_range_pct
FROM valid_measurements
NATURAL JOIN (
    VALUES ('EDA', 0.01, 25), ('TEMP', 20, 40), ('ACC_X', -2, 2), ('ACC_Y', -2, 2), ('ACC_Z', -2, 2),
        ('HR', 40, 200), ('IBI', 0.3, 2)
) AS normal_ranges (signal_type, low, high)
GROUP BY 1, 2
