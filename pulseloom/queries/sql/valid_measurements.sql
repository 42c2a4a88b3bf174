-- Measurements without those from a reset clock.
SELECT * FROM measurements WHERE measurement_timestamp >= TIMESTAMPTZ '2010-01-01 00:00:00+00'
