-- uses: shared/messages
SELECT *, rejected_lots / sent_lots AS rejected_share,
       rank() OVER (ORDER BY rejected_lots DESC) AS provider_rank
FROM (
    SELECT provider_company_id, count(DISTINCT lots.lot_id) AS sent_lots,
           count(DISTINCT rejected.lot_id) AS rejected_lots
    FROM contracts
    JOIN lots ON lots.new_lot_id = contracts.lot_id
    LEFT JOIN (SELECT DISTINCT lot_id FROM messages WHERE is_rejection) AS rejected
        ON rejected.lot_id = lots.lot_id
    WHERE provider_company_id IS NOT NULL
      AND lots.lot_id IN (SELECT lot_id FROM lot_history WHERE method = 'RESULTAT')
    GROUP BY provider_company_id
)
