-- uses: valid_measurements
SELECT measurement_id, subject_id, session_type, signal_type, measurement_timestamp, value,
    avg(value) OVER signal AS signal_avg, stddev_samp(value) OVER signal AS signal_stddev
FROM valid_measurements
WINDOW signal AS (PARTITION BY signal_type)
QUALIFY abs(value - signal_avg) > 3 * signal_stddev AND min(value) OVER signal < max(value) OVER signal
