-- uses: shared/edges
-- A breadth-first search from each source: what it has seen, and what it saw first at this depth.
WITH RECURSIVE search AS (
    SELECT source AS feature_id, 1 AS hops, list(DISTINCT target) AS newest,
           list(DISTINCT target) AS seen
    FROM edges
    GROUP BY source
    UNION ALL
    SELECT feature_id, hops + 1, list(DISTINCT target), any_value(seen) || list(DISTINCT target)
    FROM (SELECT *, unnest(newest) AS source FROM search)
    JOIN edges USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY feature_id, hops
)
SELECT feature_id, count(*) FILTER (reached <> feature_id AND hops = 1) AS direct_count,
       count(*) FILTER (reached <> feature_id) AS reachable_count,
       coalesce(max(hops) FILTER (reached <> feature_id), 0) AS farthest_hops,
       bool_or(reached = feature_id) AS on_cycle
FROM (SELECT feature_id, hops, unnest(newest) AS reached FROM search)
GROUP BY feature_id
