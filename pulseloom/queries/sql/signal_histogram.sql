WITH series AS (
    SELECT session_id, signal_type, min(value) AS series_min, max(value) AS series_max, avg(value) AS series_mean
    FROM measurements WHERE value IS NOT NULL GROUP BY ALL
)
SELECT session_id, signal_type, bin, ifnull(n, 0) AS sample_count, series_min, series_max, series_mean
FROM (SELECT *, unnest(range(50)) AS bin FROM series)
NATURAL LEFT JOIN (
    SELECT session_id, signal_type, count(*) AS n,
        if(series_min = series_max, 25,
            least(49, floor((50 * (value - series_min)) / (series_max - series_min))))::BIGINT AS bin
    FROM measurements NATURAL JOIN series
    WHERE value IS NOT NULL
    GROUP BY ALL
)
