SELECT *
FROM lot_history
WHERE method = 'RESULTAT' AND lot_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lot_id ORDER BY created_at DESC NULLS FIRST, history_id DESC) = 1
