-- uses: user_segments
SELECT user_segment, recommended_features, count(*) AS users FROM user_segments GROUP BY ALL
