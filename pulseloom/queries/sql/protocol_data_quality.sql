-- uses: valid_measurements, signal_range_check
SELECT protocol_version, signal_type, count(*) AS series, avg(null_pct) AS avg_null_pct,
    avg(out_of_range_pct) AS avg_out_of_range_pct, 100 * avg((levels = 1)::INT) AS flat_series_pct
FROM (
    SELECT if(subject_id ^@ 'S', 'V1', 'V2') AS protocol_version, session_id, signal_type,
        100 * avg((value IS NULL)::INT) AS null_pct, count(DISTINCT value) AS levels
    FROM valid_measurements
    GROUP BY ALL
)
NATURAL LEFT JOIN signal_range_check
GROUP BY ALL
