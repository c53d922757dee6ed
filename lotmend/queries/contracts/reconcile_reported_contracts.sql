-- uses: shared/messages
WITH linked AS (
    SELECT contract_number, lots.lot_id, contract_sum
    FROM contracts
    LEFT JOIN lots ON lots.new_lot_id = contracts.lot_id
    WHERE contract_number IS NOT NULL
    QUALIFY lots.lot_id IS NOT NULL OR count(lots.lot_id) OVER (PARTITION BY contract_number) = 0
), booked AS (
    SELECT contract_number, lot_id, true AS is_booked,
           CAST(CAST(max(contract_sum) AS DECIMAL(30, 2)) * 100 AS BIGINT) AS booked_total
    FROM linked
    GROUP BY ALL
), attempts AS (
    SELECT *, (CASE WHEN json_valid(request) THEN request END) -> '$.PAYLOAD' AS payload,
           count(*) FILTER (method = 'RESULTAT') OVER (PARTITION BY lot_id ORDER BY age DESC)
               AS attempt
    FROM messages
    WHERE lot_id IS NOT NULL
), reported AS (
    SELECT payload ->> 'CONTRACTNUM' AS contract_number, lot_id, history_id,
           CASE WHEN json_type(payload, 'SUMMA') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(payload ->> 'SUMMA' AS BIGINT) END AS reported_total,
           EXISTS (FROM attempts AS reply
                   WHERE reply.lot_id = attempts.lot_id AND reply.attempt = attempts.attempt
                     AND reply.method = 'CONTRACT_INFO' AND reply.state = 2) AS accepted
    FROM attempts
    WHERE method = 'RESULTAT' AND json_type(payload, 'CONTRACTNUM') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY contract_number, lot_id ORDER BY age) = 1
)
SELECT contract_number, lot_id,
       CASE WHEN history_id IS NULL THEN 'UNREPORTED'
            WHEN is_booked IS NULL THEN 'UNBOOKED'
            WHEN booked_total = reported_total THEN 'MATCHED'
            ELSE 'DIFFERENT' END AS finding,
       booked_total, reported_total, history_id, coalesce(accepted, false) AS accepted
FROM booked
FULL JOIN reported USING (contract_number, lot_id)
