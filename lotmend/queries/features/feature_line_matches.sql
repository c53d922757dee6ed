-- uses: shared/line_matches
SELECT *, count(feature_id) OVER (PARTITION BY file_id, line_position) AS match_count,
       feature_id IS NOT NULL AND row_number() OVER (
           PARTITION BY feature_id ORDER BY file_id DESC, line_position DESC) = 1 AS wins
FROM line_matches
