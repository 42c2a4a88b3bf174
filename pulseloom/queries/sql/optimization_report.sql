-- uses: projected_storage_cost, layout_recommendations, usage_totals
FROM projected_storage_cost
POSITIONAL JOIN (SELECT count(*) AS recommendation_count FROM layout_recommendations)
POSITIONAL JOIN usage_totals
