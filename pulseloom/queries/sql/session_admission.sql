-- uses: session_files
SELECT DISTINCT session_type, subject_id, issue,
    CASE
        WHEN issue IN ('test_not_performed', 'invalid_signals_no_cover_removed') THEN 'EXCLUDE'
        WHEN issue IN ('incomplete_procedure', 'duplicated_data', 'split_data') THEN 'SKIP'
        ELSE 'LOAD'
    END AS default_decision,
    replace(default_decision, 'SKIP', 'LOAD') AS lenient_decision
FROM session_files NATURAL LEFT JOIN known_issues
