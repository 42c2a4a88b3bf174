-- uses: file_samples
FROM file_samples WHERE signal_type = 'IBI'
