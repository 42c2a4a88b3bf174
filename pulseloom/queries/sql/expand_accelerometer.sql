-- uses: file_samples
FROM file_samples WHERE signal_type IN ('ACC_X', 'ACC_Y', 'ACC_Z')
