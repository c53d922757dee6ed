SELECT file_id, standard_feature_id, unnest(lines) AS line,
       CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_position
FROM (
    SELECT file_id, standard_feature_id,
           list_filter(
               list_transform(
                   regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                   lambda piece: regexp_replace(
                       piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')),
               lambda piece: piece <> '') AS lines
    FROM feature_files
)
