-- uses: shared/list_texts, shared/list_values
WITH sizes AS (
    SELECT pair_id, side, len(list_filter(items, lambda item: item <> '')) AS value_count
    FROM list_texts
), prefixes AS (
    SELECT pair_id, side, left(value, width) AS prefix, count(*) AS value_count
    FROM (SELECT *, unnest(generate_series(1, length(value))) AS width FROM list_values)
    GROUP BY ALL
)
SELECT pair_id, side, value_count, coalesce(max(prefix), '') AS prefix
FROM sizes
LEFT JOIN prefixes USING (pair_id, side, value_count)
GROUP BY pair_id, side, value_count
