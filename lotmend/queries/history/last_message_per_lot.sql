-- uses: shared/messages
SELECT lot_id, history_id, method, response, coalesce(already_sent, false) AS already_sent
FROM (SELECT DISTINCT lot_id FROM lots WHERE lot_id IS NOT NULL)
LEFT JOIN (SELECT * FROM messages WHERE age = 1) USING (lot_id)
