-- uses: shared/messages
SELECT same.history_id, lot_id, method, same.state, same.age = 1 AS is_newest
FROM messages AS same
JOIN messages AS newest USING (lot_id, method)
WHERE newest.age = 1
