-- uses: file_samples, session_admission
SELECT file_samples.* FROM file_samples NATURAL JOIN session_admission WHERE default_decision = 'LOAD'
