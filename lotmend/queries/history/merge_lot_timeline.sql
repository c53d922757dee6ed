SELECT lot_id,
       row_number() OVER (PARTITION BY lot_id ORDER BY event_time, feed, history_id, label) AS seq,
       event_time, feed, label
FROM (
    SELECT lot_id, created_at AS event_time, 'message' AS feed, method AS label, history_id
    FROM lot_history
    UNION ALL
    SELECT ids.lot_id, contract_date, 'contract', contract_number, NULL
    FROM contracts
    JOIN (SELECT DISTINCT new_lot_id, lot_id FROM lots) AS ids ON new_lot_id = contracts.lot_id
)
WHERE lot_id IS NOT NULL AND event_time IS NOT NULL
