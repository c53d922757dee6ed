-- uses: repairs/repair_lot_status
SELECT id, lot_id, new_lot_id, lots.rmq_status AS old_status,
       coalesce(new_status, lots.rmq_status) AS rmq_status
FROM lots
LEFT JOIN repair_lot_status USING (lot_id)
