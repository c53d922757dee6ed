-- uses: shared/payload_items
SELECT *, scheduled - funded AS shortfall
FROM (
    SELECT account, count(DISTINCT lot_id) AS lot_count,
           coalesce(sum(funded) FILTER (part = 'FINSRC'), 0)::DECIMAL(38, 0) AS funded,
           coalesce(sum(amount) FILTER (part = 'GRAFICS'), 0)::DECIMAL(38, 0) AS scheduled
    FROM payload_items
    WHERE part IN ('FINSRC', 'GRAFICS') AND account IS NOT NULL
    GROUP BY account
)
