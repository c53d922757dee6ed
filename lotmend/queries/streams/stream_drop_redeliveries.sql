SELECT min(history_id) AS history_id, lot_id, created_at, method, count(*) AS copies
FROM lot_history
GROUP BY lot_id, created_at, method, request, response
