WITH placed AS (FROM lot_history WHERE lot_id IS NOT NULL AND created_at IS NOT NULL)
SELECT *
FROM (
    SELECT history_id, lot_id, created_at AS sent_at, created_at + INTERVAL 24 HOURS AS deadline
    FROM placed
    WHERE method = 'RESULTAT'
) AS sent
WHERE deadline < (SELECT max(created_at) FROM placed)
  AND NOT EXISTS (FROM placed
                  WHERE placed.lot_id = sent.lot_id AND method IN ('CONTRACT_INFO', 'ERROR_INFO')
                    AND created_at BETWEEN sent_at AND deadline)
