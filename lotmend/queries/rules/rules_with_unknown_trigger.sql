SELECT rule_id, source_feature_id, source_values_id,
       CASE WHEN feature_id IS NULL THEN 'UNKNOWN_SOURCE' ELSE 'UNKNOWN_VALUE' END AS problem
FROM feature_rules
LEFT JOIN feature_catalog ON feature_id = source_feature_id
WHERE source_feature_id IS NOT NULL AND source_values_id IS NOT NULL
  AND (feature_id IS NULL
       OR (feature_type = 0 AND NOT list_contains(coalesce(allowed_values, []), source_values_id)))
