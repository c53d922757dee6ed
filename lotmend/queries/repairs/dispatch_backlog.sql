SELECT customer_company_id,
       count(DISTINCT contract_number) AS contract_count,
       count(DISTINCT contract_number) FILTER (requested IS NULL) AS unrequested_count,
       CAST(sum(contract_sum) AS DECIMAL(28, 2)) AS total_sum,
       min(contract_date) AS oldest_date
FROM (SELECT DISTINCT * FROM contracts)
LEFT JOIN (SELECT DISTINCT contract_number, true AS requested FROM contract_requests)
    USING (contract_number)
WHERE contract_number IS NOT NULL
  AND deal_id IN (SELECT id FROM deals WHERE status_id = 102)
  AND lot_id IN (
      SELECT new_lot_id FROM lots WHERE rmq_status = 'REQUEST_ETP' AND lots.lot_id IS NOT NULL)
GROUP BY customer_company_id
