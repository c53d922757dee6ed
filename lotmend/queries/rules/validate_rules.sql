WITH checked AS (
    SELECT *
    FROM feature_rules
    LEFT JOIN feature_catalog ON feature_id = target_feature_id
    WHERE company_cert_id <> 0 AND target_feature_id <> 0
      AND source_feature_id IS NULL AND source_values_id IS NULL
)
SELECT 'INVALID_VALUE' AS violation, feature_id, rule_id, value_id
FROM (SELECT *, unnest(target_values) AS value_id FROM checked WHERE feature_type = 0)
WHERE NOT list_contains(coalesce(allowed_values, []), value_id)
UNION
SELECT 'UNKNOWN_FEATURE', target_feature_id, NULL, NULL
FROM checked
WHERE feature_id IS NULL
