-- uses: daily_query_usage
SELECT ifnull(sum(query_count), 0)::BIGINT AS total_queries, ifnull(sum(total_tb_billed), 0) AS total_tb_billed,
    ifnull(sum(estimated_cost_usd), 0) AS estimated_cost_usd, avg(cache_hit_rate) AS avg_cache_hit_rate
FROM daily_query_usage
