-- uses: shared/messages
SELECT lot_id, history_id, created_at, method,
       count(*) OVER (PARTITION BY lot_id) AS message_count, already_sent
FROM messages
WHERE lot_id IS NOT NULL
QUALIFY age = 1
