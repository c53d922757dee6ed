WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY lot_id ORDER BY created_at) AS pause
    FROM lot_history
    WHERE lot_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY lot_id ORDER BY created_at) AS burst
    FROM paused
)
SELECT lot_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS message_count,
       count(*) FILTER (method = 'RESULTAT') AS result_count
FROM numbered
GROUP BY lot_id, burst
HAVING count(*) >= 5
