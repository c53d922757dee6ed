-- uses: shared/edges
WITH RECURSIVE paths AS (
    SELECT source, target FROM edges
    UNION
    SELECT paths.source, edges.target FROM paths JOIN edges ON edges.source = paths.target
), nodes AS (
    SELECT feature_id,
           feature_id IN (SELECT target FROM paths
                          WHERE source IN (SELECT source FROM paths WHERE source = target))
               AS blocked
    FROM (SELECT source AS feature_id FROM edges UNION SELECT target FROM edges)
), walks AS (
    SELECT feature_id, 0 AS depth FROM nodes WHERE NOT blocked
    UNION
    SELECT target, depth + 1
    FROM walks
    JOIN edges ON source = walks.feature_id
    JOIN nodes ON nodes.feature_id = target AND NOT blocked
)
SELECT feature_id, max(depth) AS depth, blocked
FROM nodes
LEFT JOIN walks USING (feature_id)
GROUP BY feature_id, blocked
