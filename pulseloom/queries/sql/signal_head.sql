SELECT session_id, signal_type, measurement_timestamp, value,
    (epoch_us(measurement_timestamp) - min(epoch_us(measurement_timestamp)) OVER series) / 1e6
        AS seconds_from_start
FROM measurements
WINDOW series AS (PARTITION BY session_id, signal_type)
QUALIFY seconds_from_start < if(signal_type = 'BVP', 10, 300)
