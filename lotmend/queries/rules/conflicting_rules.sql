SELECT min(rule_id) AS first_rule_id, company_cert_id, source_feature_id, source_values_id,
       target_feature_id, count(*) AS rule_count
FROM feature_rules
WHERE target_feature_id <> 0 AND len(list_distinct(target_values)) > 0
GROUP BY company_cert_id, source_feature_id, source_values_id, target_feature_id
HAVING len(list_reduce(list(list_distinct(target_values)), lambda a, b: list_intersect(a, b))) = 0
