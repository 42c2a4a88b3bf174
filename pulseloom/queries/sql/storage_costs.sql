SELECT table_name, row_count,
    round((size_bytes / 2 ** 30)::DECIMAL(38, 12), 2)::DOUBLE AS size_gb,
    round((size_bytes / 2 ** 30 * 0.02)::DECIMAL(38, 12), 4)::DOUBLE AS monthly_storage_cost_usd,
    round((size_bytes / 2 ** 40 * 6.25)::DECIMAL(38, 12), 4)::DOUBLE AS full_scan_cost_usd,
    MAP {'dim': 'Dimension', 'fact': 'Fact', 'derived': 'Derived', 'analytics': 'Analytics', '': 'Other'}
        [regexp_extract(table_name, '(?s)^(dim|fact|derived|analytics).', 1)] AS table_category
FROM table_stats
WHERE row_count > 0
