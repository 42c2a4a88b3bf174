-- uses: beat_pairs
SELECT subject_id, session_id, session_type, date_trunc('minute', measurement_timestamp) AS window_start,
    count(*) AS beat_count, stddev_samp(ibi_ms) AS sdnn, sqrt(avg(step * step)) AS rmssd,
    100 * avg((abs(step) > 50)::INT) AS pnn50, avg(ibi_ms) AS mean_ibi_ms, 60000 / mean_ibi_ms AS avg_hr_bpm,
    min(ibi_ms) AS min_ibi_ms, max(ibi_ms) AS max_ibi_ms
FROM (SELECT *, ibi_ms - prev_ibi_ms AS step FROM beat_pairs)
GROUP BY 1, 2, 3, 4
HAVING beat_count >= 5
