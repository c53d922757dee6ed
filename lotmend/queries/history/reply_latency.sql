-- uses: shared/messages
SELECT sent.history_id, sent.lot_id, sent.created_at AS sent_at,
       reply.history_id AS reply_history_id, reply.method AS reply_method,
       reply.state AS reply_state,
       epoch_us(reply.created_at) - epoch_us(sent.created_at) AS wait_micros
FROM (
    SELECT *, lead(history_id) OVER (PARTITION BY lot_id ORDER BY created_at, history_id) AS next_id
    FROM lot_history
    WHERE lot_id IS NOT NULL AND created_at IS NOT NULL
      AND method IN ('RESULTAT', 'CONTRACT_INFO', 'ERROR_INFO')
) AS sent
LEFT JOIN messages AS reply ON reply.history_id = next_id AND reply.method <> 'RESULTAT'
WHERE sent.method = 'RESULTAT'
