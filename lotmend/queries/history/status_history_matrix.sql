-- uses: shared/messages
SELECT rmq_status, history_id IS NOT NULL AS has_history, method AS last_method,
       state AS last_state, count(*) AS lot_rows
FROM lots
LEFT JOIN (SELECT * FROM messages WHERE age = 1) USING (lot_id)
GROUP BY ALL
