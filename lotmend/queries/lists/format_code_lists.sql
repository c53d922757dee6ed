-- uses: shared/list_texts, shared/list_values
SELECT pair_id, side, count(value) AS value_count,
       coalesce(string_agg('''' || value || ''',', ',' ORDER BY pos), '') AS quoted_text,
       coalesce(string_agg(value || ',', ',' ORDER BY pos), '') AS plain_text,
       coalesce(string_agg('''' || value || '''', ',' ORDER BY pos), '') AS in_list
FROM (SELECT pair_id, side FROM list_texts)
LEFT JOIN list_values USING (pair_id, side)
GROUP BY pair_id, side
