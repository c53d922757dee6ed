-- uses: shared/newest_payloads, shared/priced_contracts
SELECT *
FROM (
    SELECT lots.lot_id, contract_number, contract_sum,
           coalesce(CASE WHEN json_type(payload, '$.AVANS') LIKE '%BIGINT'
                         THEN TRY_CAST(payload ->> '$.AVANS' AS BIGINT) END, 0) AS sent_advance,
           advance,
           coalesce(CASE WHEN json_type(payload, '$.SUMNDS') LIKE '%BIGINT'
                         THEN TRY_CAST(payload ->> '$.SUMNDS' AS BIGINT) END, 0) AS sent_vat,
           vat
    FROM newest_payloads
    JOIN lots ON lots.lot_id = newest_payloads.lot_id
    JOIN priced_contracts ON priced_contracts.lot_id = lots.new_lot_id
    WHERE contract_number = (payload ->> '$.CONTRACTNUM')
      AND json_type(payload, '$.CONTRACTNUM') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY lots.lot_id ORDER BY contract_sum DESC NULLS LAST) = 1
)
WHERE sent_advance <> advance OR sent_vat <> vat
