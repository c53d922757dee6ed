WITH RECURSIVE held AS (
    SELECT contract_number, 'marketplace' AS id_space, lot_id FROM contracts
    UNION
    SELECT contract_number, 'budget', lots.lot_id
    FROM contracts JOIN lots ON lots.new_lot_id = contracts.lot_id
), ties AS (
    SELECT DISTINCT one.contract_number AS member, other.contract_number AS partner
    FROM held AS one JOIN held AS other USING (id_space, lot_id)
    WHERE other.contract_number IS NOT NULL
), reached AS (
    SELECT contract_number, contract_number AS member
    FROM contracts WHERE contract_number IS NOT NULL
    UNION
    SELECT contract_number, partner FROM reached JOIN ties USING (member)
)
SELECT contract_number, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY contract_number
