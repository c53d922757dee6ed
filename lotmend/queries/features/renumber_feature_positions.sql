SELECT id, standard_feature_id, old_position,
       row_number() OVER (
           PARTITION BY standard_feature_id
           ORDER BY CASE WHEN old_position > 0 THEN old_position END NULLS LAST, id
       ) AS position_number
FROM (SELECT id, standard_feature_id, position_number AS old_position FROM features)
WHERE standard_feature_id IS NOT NULL
