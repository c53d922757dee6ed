SELECT contract_number, contract_sum, lots.id AS lot_row_id, lots.lot_id, history_id, created_at,
       method
FROM lot_history
JOIN lots ON lots.lot_id = lot_history.lot_id
JOIN contracts ON contracts.lot_id = lots.new_lot_id
