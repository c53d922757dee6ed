-- uses: shared/newest_results
SELECT lots.lot_id, contract_number, customer_company_id, provider_company_id, contract_sum,
       new_lot_id, request, created_at, lots.id AS lot_row_id
FROM newest_results
JOIN lots ON lots.lot_id = newest_results.lot_id
JOIN contracts ON contracts.lot_id = lots.new_lot_id
WHERE lots.lot_id IN (SELECT lot_id FROM lots WHERE rmq_status IN ('RESULTAT', 'ERROR_INFO'))
  AND lots.lot_id IN (
      SELECT lot_id
      FROM lot_history
      WHERE method = 'CONTRACT_INFO' AND created_at >= TIMESTAMP '2025-04-07'
        AND contains(lower(response), 'аванс'))
QUALIFY row_number() OVER (
    PARTITION BY lots.lot_id
    ORDER BY contract_number, lots.id, contract_sum, customer_company_id, provider_company_id) = 1
