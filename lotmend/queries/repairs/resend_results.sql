-- uses: shared/lot_checks, shared/valid_documents
WITH candidates AS (
    SELECT contract_number, lots.lot_id, last_method, already_sent, patchable,
           bool_or(incomplete OR customer_company_id IS NULL OR provider_company_id IS NULL
                   OR contract_sum IS NULL) AS bad
    FROM contracts
    JOIN lots ON lots.new_lot_id = contracts.lot_id
    JOIN lot_checks ON lot_checks.lot_id = lots.lot_id
    GROUP BY ALL
), decided AS (
    SELECT contract_number, lot_id, last_method,
           CASE WHEN bool_or(bad) OVER (PARTITION BY contract_number) THEN 'BAD_ROW'
                WHEN already_sent THEN 'ALREADY_SENT'
                WHEN NOT EXISTS (FROM valid_documents AS document
                                 WHERE document.contract_number = candidates.contract_number)
                    THEN 'NO_DOC'
                WHEN NOT patchable THEN 'BAD_PAYLOAD'
                ELSE 'READY' END AS outcome
    FROM candidates
)
SELECT request_pos, contract_number, lot_id, last_method,
       coalesce(outcome, 'NO_CANDIDATE') AS outcome
FROM contract_requests
LEFT JOIN decided USING (contract_number)
