-- uses: stress_patterns
SELECT subject_id
FROM stress_patterns ANTI JOIN stress_feature_users USING (subject_id)
WHERE max_stress_index > 0.7
