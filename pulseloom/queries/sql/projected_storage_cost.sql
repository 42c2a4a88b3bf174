SELECT sum(size_bytes) / 2 ** 30 AS total_storage_gb, 0.02 * total_storage_gb AS monthly_storage_cost,
    0.01 * total_storage_gb AS monthly_long_term_storage_cost
FROM table_stats
