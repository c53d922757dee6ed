-- uses: shared/payload_items
WITH months AS (
    SELECT TRY_CAST(item ->> '$.FINYEAR' AS INTEGER) AS fin_year,
           TRY_CAST(item ->> '$.MONTH' AS INTEGER) AS fin_month, expense,
           count(DISTINCT lot_id) AS lot_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 0)) AS amount,
           CAST(coalesce(sum(advance), 0) AS DECIMAL(38, 0)) AS advance
    FROM payload_items
    WHERE part = 'GRAFICS'
      AND json_type(item, '$.FINYEAR') LIKE '%BIGINT' AND json_type(item, '$.MONTH') LIKE '%BIGINT'
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY fin_year, expense ORDER BY fin_month) AS amount_to_date
FROM months
WHERE fin_year IS NOT NULL AND fin_month IS NOT NULL
