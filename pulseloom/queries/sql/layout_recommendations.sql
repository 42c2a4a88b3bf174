SELECT table_name, 'PARTITIONING' AS recommendation_type, 'HIGH' AS priority,
    'Large table without partitioning' AS issue,
    'Partition by the date that queries filter on' AS recommendation,
    'A query on a few days skips all other days' AS potential_savings
FROM table_stats
WHERE row_count > 100000 AND ifnull(partitioning_type, '') = ''
UNION ALL
SELECT table_name, 'CLUSTERING', 'MEDIUM', 'No clustering configured',
    'Cluster by the columns that queries filter on most', 'A selective query skips most blocks'
FROM table_stats
WHERE row_count > 10000 AND ifnull(len(clustering_ordinal_positions), 0) = 0
UNION ALL
SELECT table_name, 'PARTITION_FILTER', 'LOW', 'Partition filter not required',
    'Require a filter on the partition column', 'No full scan by accident'
FROM table_stats
WHERE row_count > 0 AND partitioning_type <> '' AND require_partition_filter IS NOT TRUE
