-- uses: prepare_subjects
SELECT count(*) AS subjects, count(*) FILTER (cohort = 'V1') AS v1_subjects,
    count(*) FILTER (cohort = 'V2') AS v2_subjects, min(age) AS min_age, max(age) AS max_age,
    avg(age) AS avg_age, min(bmi) AS min_bmi, max(bmi) AS max_bmi, avg(bmi) AS avg_bmi,
    (
        SELECT ifnull(string_agg(gender || '=' || n, ', ' ORDER BY gender), '')
        FROM (SELECT gender, count(*) AS n FROM prepare_subjects GROUP BY ALL)
    ) AS gender_counts
FROM prepare_subjects
