-- uses: session_files
SELECT path, session_type, subject_id, file_name[:-5] AS signal, strlen(content) AS size_bytes
FROM session_files
WHERE regexp_full_match(file_name, '(BVP|EDA|TEMP|ACC|HR|IBI)\.csv')
