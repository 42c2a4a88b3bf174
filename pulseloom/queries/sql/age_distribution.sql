-- uses: prepare_subjects
SELECT count(age) AS age_count, avg(age) AS mean_age, stddev_samp(age) AS stddev_age, min(age) AS min_age,
    quantile_cont(age, 0.25) AS q1_age, quantile_cont(age, 0.5) AS median_age,
    quantile_cont(age, 0.75) AS q3_age, max(age) AS max_age
FROM prepare_subjects
