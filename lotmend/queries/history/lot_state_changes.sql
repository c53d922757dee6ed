WITH placed AS (
    SELECT *, row_number() OVER lot AS place, lag(method) OVER lot AS method_before,
           count(*) OVER (PARTITION BY lot_id) AS total
    FROM lot_history
    WHERE lot_id IS NOT NULL
    WINDOW lot AS (PARTITION BY lot_id ORDER BY created_at NULLS LAST, history_id)
)
SELECT lot_id, row_number() OVER runs AS run_no, history_id, created_at, method,
       coalesce(lead(place) OVER runs, total + 1) - place AS run_length,
       lead(created_at) OVER runs AS next_change_at
FROM placed
WHERE place = 1 OR method IS DISTINCT FROM method_before
WINDOW runs AS (PARTITION BY lot_id ORDER BY place)
