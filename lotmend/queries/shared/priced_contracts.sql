SELECT *,
       CAST(trunc(CAST(contract_sum AS DECIMAL(30, 2)) * rate) AS BIGINT) // 100 * 100 AS advance,
       CAST(floor(CAST(CAST(trunc(CAST(contract_sum AS DECIMAL(30, 2)) * 12) AS BIGINT) AS DOUBLE)
                  / 112 * 100) AS BIGINT) AS vat
FROM (
    SELECT *,
           CASE WHEN contract_sum >= 1000000000 THEN 15 WHEN contract_sum IS NOT NULL THEN 30 END
               AS rate
    FROM contracts
)
