-- uses: shared/list_values
SELECT pair_id, pos, value, count(contract_number) AS contract_rows,
       CAST(sum(contract_sum) AS DECIMAL(28, 2)) AS total_sum
FROM (
    SELECT pair_id, value, min(pos) AS pos
    FROM list_values
    WHERE side = 'first' AND value <> ''
    GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT * FROM contracts) ON contract_number = value
GROUP BY ALL
