-- uses: shared/newest_results
SELECT lot_id, payload
FROM (
    SELECT lot_id, (CASE WHEN json_valid(request) THEN request END) -> '$.PAYLOAD' AS payload
    FROM newest_results
)
WHERE json_type(payload) = 'OBJECT'
