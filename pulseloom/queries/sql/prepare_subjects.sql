SELECT DISTINCT ON (subject_id) subject_id, if(subject_id ^@ 'S', 'V1', 'V2') AS cohort, age, weight_kg,
    height_cm, weight_kg / nullif((height_cm / 100) ** 2, 0) AS bmi, gender
FROM (
    SELECT info AS subject_id, line_no,
        try_cast(regexp_extract(replace(age, '*', ''), '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS age,
        try_cast(regexp_extract(replace(COLUMNS(['weight_kg', 'height_cm']), '*', ''),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE),
        -- DuckDB upper-cases letter for letter, whereas Unicode turns the sharp s into two.
        nullif(upper(replace(regexp_replace(gender, '^\s+|\s+$', '', 'g'), 'ß', 'SS')), '') AS gender
    FROM subject_info
)
WHERE subject_id <> '' AND age IS NOT NULL AND isfinite(weight_kg) AND isfinite(height_cm)
ORDER BY subject_id, line_no DESC
