-- uses: shared/messages
WITH numbered AS (
    SELECT *, count(*) FILTER (method = 'RESULTAT')
                  OVER (PARTITION BY lot_id ORDER BY created_at, history_id) AS attempt_no
    FROM messages
    WHERE lot_id IS NOT NULL AND created_at IS NOT NULL
), attempts AS (
    SELECT attempt_no,
           last(is_rejection ORDER BY created_at, history_id)
               FILTER (is_rejection OR (method = 'CONTRACT_INFO' AND state = 2)) AS rejected
    FROM numbered
    WHERE attempt_no > 0
    GROUP BY lot_id, attempt_no
)
SELECT attempt_no, count(*) AS attempt_count, count(*) FILTER (NOT rejected) AS accepted_count,
       count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (rejected IS NULL) AS open_count
FROM attempts
GROUP BY attempt_no
