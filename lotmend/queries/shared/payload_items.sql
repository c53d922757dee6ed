-- uses: shared/newest_payloads
-- The non-null elements of the payload's arrays, with the members that have the right JSON type.
SELECT lot_id, part, CAST(place AS INTEGER) AS line_no, item,
       CASE WHEN json_type(item, '$.KLS') = 'VARCHAR' THEN item ->> '$.KLS' END AS account,
       CASE WHEN json_type(item, '$.TOVAR') = 'VARCHAR' THEN item ->> '$.TOVAR' END AS goods_code,
       CASE WHEN json_type(item, '$.EXPENSE') = 'VARCHAR' THEN item ->> '$.EXPENSE' END AS expense,
       CASE WHEN json_type(item, '$.SUMMA') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.SUMMA' AS BIGINT) END AS funded,
       CASE WHEN json_type(item, '$.AVANS') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.AVANS' AS BIGINT) END AS advance,
       CASE WHEN json_type(item, '$.TOVARSUMMA') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.TOVARSUMMA' AS BIGINT) END AS amount,
       CASE WHEN json_type(item, '$.TOVARPRICE') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.TOVARPRICE' AS BIGINT) END AS price,
       TRY_CAST(CAST(item -> '$.TOVARAMOUNT' AS VARCHAR) AS DECIMAL(28, 6)) AS quantity
FROM (
    SELECT lot_id, part, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT lot_id,
               unnest(['SPECIFICATIONS', 'GRAFICS', 'FINSRC']) AS part,
               unnest([json_extract(payload, '$.SPECIFICATIONS[*]'),
                       json_extract(payload, '$.GRAFICS[*]'),
                       json_extract(payload, '$.FINSRC[*]')]) AS items
        FROM newest_payloads
    )
)
WHERE json_type(item) <> 'NULL'
