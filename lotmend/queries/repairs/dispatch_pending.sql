SELECT request_pos, contract_number, lot_id,
       CASE WHEN lot_id IS NULL THEN 'NO_LOT' ELSE 'READY' END AS outcome
FROM contract_requests
LEFT JOIN (
    SELECT contract_number, min(lots.lot_id) AS lot_id
    FROM contracts
    JOIN deals ON deals.id = contracts.deal_id AND status_id = 102
    JOIN lots ON lots.new_lot_id = contracts.lot_id AND rmq_status = 'REQUEST_ETP'
    GROUP BY contract_number
) USING (contract_number)
