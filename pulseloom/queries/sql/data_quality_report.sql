-- uses: valid_measurements, flag_outliers
SELECT * EXCLUDE (outliers, hertz), ifnull(outliers, 0) AS outlier_count,
    round((100 * outlier_count / total_measurements)::DECIMAL(38, 12), 2)::DOUBLE AS outlier_percentage,
    round((100 * null_count / total_measurements)::DECIMAL(38, 12), 2)::DOUBLE AS null_percentage,
    round(duration_minutes * 60) * hertz AS expected_sample_count,
    round((100 * total_measurements / nullif(expected_sample_count, 0))::DECIMAL(38, 12), 2)::DOUBLE
        AS data_completeness_pct
FROM (
    SELECT subject_id, session_type, signal_type, count(*) AS total_measurements,
        count(DISTINCT timezone('UTC', measurement_timestamp)::DATE) AS days_recorded,
        min(measurement_timestamp) AS first_measurement, max(measurement_timestamp) AS last_measurement,
        (epoch_us(last_measurement) - epoch_us(first_measurement)) // 1000000 / 60 AS duration_minutes,
        avg(value) AS avg_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
        max(value) AS max_value, count(*) - count(value) AS null_count
    FROM valid_measurements
    GROUP BY 1, 2, 3
)
NATURAL LEFT JOIN (
    SELECT subject_id, session_type, signal_type, count(*) AS outliers FROM flag_outliers GROUP BY ALL
)
NATURAL LEFT JOIN (
    VALUES ('BVP', 64), ('ACC_X', 32), ('ACC_Y', 32), ('ACC_Z', 32), ('EDA', 4), ('TEMP', 4), ('HR', 1)
) AS nominal_rates (signal_type, hertz)
