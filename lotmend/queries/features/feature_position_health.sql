SELECT standard_feature_id, count(*) AS feature_count, count(*) - count(placed) AS unplaced_count,
       count(DISTINCT placed) FILTER (holders > 1) AS shared_positions,
       coalesce(max(placed), 0) - count(DISTINCT placed) AS gap_count,
       count(*) FILTER (uz IS NULL OR uz = '') AS unnamed_count
FROM (
    SELECT standard_feature_id, CASE WHEN position_number > 0 THEN position_number END AS placed,
           count(*) OVER (PARTITION BY standard_feature_id, position_number) AS holders,
           (CASE WHEN json_valid(name) THEN name END) ->> '$.uz' AS uz
    FROM features
    WHERE standard_feature_id IS NOT NULL
)
GROUP BY standard_feature_id
