-- Each text that is not null, with its trimmed values as a list.
SELECT pair_id, side,
       list_transform(
           CASE WHEN layout <> 'commas' AND pieces[-1] = '' THEN array_pop_back(pieces)
                ELSE pieces END,
           lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
       ) AS items
FROM (
    SELECT pair_id, layout, side,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''),
                                 CASE WHEN layout = 'commas' THEN ',' ELSE '\r\n|\r|\n' END)
               AS pieces
    FROM (
        SELECT pair_id, layout, 'first' AS side, first_text AS content FROM list_pairs
        UNION ALL
        SELECT pair_id, layout, 'second', second_text FROM list_pairs
    )
    WHERE content IS NOT NULL
)
