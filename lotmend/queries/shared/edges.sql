SELECT rule_id, source_feature_id AS source, target_feature_id AS target
FROM feature_rules
WHERE source_feature_id IS NOT NULL AND target_feature_id <> 0
