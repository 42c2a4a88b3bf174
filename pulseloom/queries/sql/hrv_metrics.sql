-- uses: hrv_windows
-- A label is picked by the number of bounds that the figure reaches.
SELECT *,
    ['VERY_LOW_HRV', 'LOW_HRV', 'NORMAL_HRV', 'HIGH_HRV']
        [1 + len([b FOR b IN [20, 50, 100] IF sdnn >= b])] AS hrv_category,
    ['POOR_RECOVERY', 'MODERATE_RECOVERY', 'GOOD_RECOVERY']
        [1 + len([b FOR b IN [15, 30] IF rmssd >= b])] AS recovery_status
FROM hrv_windows
