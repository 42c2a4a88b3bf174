SELECT if(measurement_timestamp < TIMESTAMPTZ '2023-02-21 00:00:00+00', 'ARCHIVE', 'LIVE') AS tier,
    timezone('UTC', measurement_timestamp)::DATE AS measurement_date, count(*) AS row_count,
    count(DISTINCT session_id) AS sessions
FROM measurements
GROUP BY ALL
