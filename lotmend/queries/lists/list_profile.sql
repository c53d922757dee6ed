-- uses: shared/list_values
SELECT pair_id,
       count(value) FILTER (side = 'first') AS first_count,
       count(DISTINCT value) FILTER (side = 'first') AS first_distinct,
       count(value) FILTER (side = 'second') AS second_count,
       count(DISTINCT value) FILTER (side = 'second') AS second_distinct,
       first_distinct + second_distinct - count(DISTINCT value) AS shared_distinct
FROM list_pairs
LEFT JOIN list_values USING (pair_id)
GROUP BY pair_id
