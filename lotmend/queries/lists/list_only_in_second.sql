-- uses: shared/list_values
SELECT pair_id, pos, value
FROM (FROM list_values WHERE side = 'second')
ANTI JOIN (FROM list_values WHERE side = 'first') USING (pair_id, value)
