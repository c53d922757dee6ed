-- uses: shared/payload_items
SELECT goods_code, property_no, value_no, count(*) AS line_count,
       count(DISTINCT lot_id) AS lot_count
FROM (
    SELECT DISTINCT lot_id, line_no, goods_code,
           TRY_CAST(property ->> '$.PROP_NUMB' AS INTEGER) AS property_no,
           TRY_CAST(property ->> '$.VAL_NUMB' AS INTEGER) AS value_no
    FROM (SELECT *, unnest(json_extract(item, '$.PROPERTIES[*]')) AS property FROM payload_items)
    WHERE part = 'SPECIFICATIONS'
      AND json_type(property, '$.PROP_NUMB') LIKE '%BIGINT'
      AND json_type(property, '$.VAL_NUMB') LIKE '%BIGINT'
)
WHERE goods_code IS NOT NULL AND property_no IS NOT NULL AND value_no IS NOT NULL
GROUP BY ALL
