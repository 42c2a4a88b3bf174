SELECT DISTINCT ON (measurement_id) *
FROM measurements
ORDER BY measurement_id, loaded_at DESC, value DESC NULLS LAST, measurement_timestamp DESC, subject_id DESC,
    session_id DESC, signal_type DESC, session_type DESC, data_quality_flag DESC NULLS LAST
