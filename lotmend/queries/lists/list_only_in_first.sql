-- uses: shared/list_values
SELECT pair_id, min(pos) AS pos, value, '''' || value || ''',' AS line
FROM (FROM list_values WHERE side = 'first')
ANTI JOIN (FROM list_values WHERE side = 'second') USING (pair_id, value)
GROUP BY pair_id, value
