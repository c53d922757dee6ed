-- uses: shared/payload_items
SELECT lot_id, line_no, goods_code,
       CASE WHEN json_type(item, '$.TOVARNAME') = 'VARCHAR'
            THEN item ->> '$.TOVARNAME' END AS goods_name,
       CASE WHEN json_type(item, '$.TOVAREDIZM') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.TOVAREDIZM' AS INTEGER) END AS unit_code,
       quantity, price, amount AS line_total, expense,
       CASE WHEN json_type(item, '$.NOTE[0].MANUFACTURER') = 'VARCHAR'
            THEN item ->> '$.NOTE[0].MANUFACTURER' END AS manufacturer,
       CASE WHEN json_type(item, '$.NOTE[0].COUNTRY') = 'VARCHAR'
            THEN item ->> '$.NOTE[0].COUNTRY' END AS country
FROM payload_items
WHERE part = 'SPECIFICATIONS'
