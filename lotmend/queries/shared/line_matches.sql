-- uses: shared/listed_lines
-- Each listed line with every feature it matches, or once with a null feature.
SELECT file_id, line_position, line, named.id AS feature_id
FROM listed_lines
LEFT JOIN (
    SELECT *, (CASE WHEN json_valid(name) THEN name END) ->> '$.uz' AS uz FROM features
) AS named
    ON named.standard_feature_id = listed_lines.standard_feature_id
   AND lower(uz) LIKE '%' || lower(line) || '%' ESCAPE '\'
