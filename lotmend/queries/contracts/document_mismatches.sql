SELECT contract_number, doc_id, lot_id, customer_id, provider_id,
       CASE WHEN EXISTS (FROM contracts
                         WHERE contracts.contract_number = document.contract_number
                           AND contracts.lot_id IS NOT DISTINCT FROM document.lot_id)
            THEN 'COMPANY' ELSE 'LOT' END AS problem
FROM contract_documents AS document
WHERE contract_number IN (SELECT contract_number FROM contracts)
  AND NOT EXISTS (FROM contracts
                  WHERE contracts.contract_number = document.contract_number
                    AND contracts.lot_id IS NOT DISTINCT FROM document.lot_id
                    AND customer_company_id IS NOT DISTINCT FROM customer_id
                    AND provider_company_id IS NOT DISTINCT FROM provider_id)
