-- uses: shared/messages
SELECT history_id, contract_number, lot_id, created_at,
       coalesce(contains(lower(response), 'аванс'), false) AS about_advance
FROM messages
LEFT JOIN (
    SELECT DISTINCT lots.lot_id, contract_number
    FROM lots
    JOIN contracts ON contracts.lot_id = lots.new_lot_id
    WHERE contract_number IS NOT NULL
) USING (lot_id)
WHERE is_rejection
  AND NOT (method = 'ERROR_INFO' AND contains(coalesce(response, ''), 'уже есть в системе'))
