-- uses: shared/list_texts
SELECT pair_id, side, generate_subscripts(items, 1) AS pos, unnest(items) AS value
FROM list_texts
