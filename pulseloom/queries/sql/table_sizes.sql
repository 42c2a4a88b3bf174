SELECT table_name, table_type, row_count, round((size_bytes / 2 ** 20)::DECIMAL(38, 12), 2)::DOUBLE AS size_mb
FROM table_stats
