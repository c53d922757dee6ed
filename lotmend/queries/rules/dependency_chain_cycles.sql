-- uses: shared/edges
WITH RECURSIVE links AS (
    SELECT feature_id,
           (SELECT arg_min(target, rule_id) FROM edges WHERE source = feature_id) AS next_feature_id
    FROM (SELECT source AS feature_id FROM edges UNION SELECT target FROM edges)
), ending AS (
    SELECT feature_id, feature_id AS end_feature_id, CAST(0 AS BIGINT) AS hops
    FROM links WHERE next_feature_id IS NULL
    UNION ALL
    SELECT links.feature_id, end_feature_id, hops + 1
    FROM ending JOIN links ON next_feature_id = ending.feature_id
)
SELECT feature_id, next_feature_id, hops IS NULL AS endless, end_feature_id, hops
FROM links
LEFT JOIN ending USING (feature_id)
