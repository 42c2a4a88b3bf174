-- uses: session_files
SELECT session_type, subject_id, 7 - len(absent) AS files_found, 7::BIGINT AS files_expected,
    absent AS missing_files, issue AS known_issue,
    CASE WHEN issue <> '' THEN 'PROBLEMATIC' WHEN absent <> [] THEN 'INCOMPLETE' ELSE 'GOOD' END AS quality,
    ifnull(bytes, 0) / 2 ** 20 AS total_size_mb
FROM (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS absent
    FROM (
        SELECT session_type, subject_id, expected, list(file_name) AS names,
            sum(strlen(content)) FILTER (list_contains(expected, file_name)) AS bytes
        FROM (
            SELECT *, ['ACC.csv', 'BVP.csv', 'EDA.csv', 'HR.csv', 'IBI.csv', 'TEMP.csv', 'tags.csv'] AS expected
            FROM session_files
        )
        GROUP BY ALL
    )
)
NATURAL LEFT JOIN known_issues
