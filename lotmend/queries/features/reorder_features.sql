-- uses: shared/line_matches
SELECT id, standard_feature_id, features.position_number AS old_position,
       coalesce(line_position, features.position_number) AS position_number
FROM features
LEFT JOIN line_matches ON feature_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_position DESC) = 1
