WITH sendings AS (
    SELECT *, (CASE WHEN json_valid(request) THEN request END) -> '$.PAYLOAD' AS payload
    FROM lot_history
    WHERE method = 'RESULTAT' AND lot_id IS NOT NULL AND created_at IS NOT NULL
), members AS (
    SELECT lot_id, history_id, created_at, member_name, payload ->> member_name AS new_value
    FROM sendings, unnest(['SUMMA', 'SUMNDS', 'AVANS', 'PROC_ID', 'REESTR_ID']) AS _(member_name)
    WHERE json_type(payload) = 'OBJECT'
)
SELECT lot_id, history_id, lag(history_id) OVER member AS previous_history_id, member_name,
       lag(new_value) OVER member AS old_value, new_value
FROM members
WINDOW member AS (PARTITION BY lot_id, member_name ORDER BY created_at, history_id)
QUALIFY previous_history_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
