-- uses: shared/checked_results
WITH graded AS (
    SELECT history_id, lot_id, document -> '$.PAYLOAD' AS payload,
           CASE WHEN request IS NULL THEN 'MISSING'
                WHEN broken THEN 'BROKEN'
                WHEN json_type(document, '$.PAYLOAD') = 'OBJECT' THEN 'OK'
                ELSE 'NO_PAYLOAD' END AS status
    FROM checked_results
), headers AS (
    SELECT history_id, payload ->> '$.CONTRACTNUM' AS contract_number,
           payload ->> '$.VENDORNAME' AS vendor_name,
           coalesce(TRY_CAST(payload ->> '$.SUMMA' AS BIGINT), 0) AS total,
           coalesce(TRY_CAST(payload ->> '$.SUMNDS' AS BIGINT), 0) AS vat,
           coalesce(TRY_CAST(payload ->> '$.AVANS' AS BIGINT), 0) AS advance,
           coalesce(TRY_CAST(payload ->> '$.AVANSDAY' AS INTEGER), 0) AS advance_days,
           coalesce(json_array_length(payload, '$.SPECIFICATIONS'), 0)::INTEGER AS goods_count,
           coalesce(json_array_length(payload, '$.GRAFICS'), 0)::INTEGER AS schedule_count,
           coalesce(json_array_length(payload, '$.LINKS'), 0)::INTEGER AS link_count
    FROM graded
    WHERE status = 'OK'
)
SELECT history_id, lot_id, status, headers.* EXCLUDE (history_id)
FROM graded
LEFT JOIN headers USING (history_id)
