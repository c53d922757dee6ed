SELECT DISTINCT rule_id, feature_id, target_value, min_value, max_value,
       CASE WHEN target_value < min_value THEN 'BELOW' ELSE 'ABOVE' END AS side
FROM (SELECT *, unnest(target_values) AS target_value FROM feature_rules)
JOIN feature_catalog ON feature_id = target_feature_id AND feature_type = 1
WHERE target_value < min_value OR target_value > max_value
