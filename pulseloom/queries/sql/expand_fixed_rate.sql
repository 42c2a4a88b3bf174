-- uses: file_samples
FROM file_samples WHERE signal_type IN ('BVP', 'EDA', 'TEMP', 'HR')
