-- uses: repairs/advance_complaints, shared/lot_checks, shared/valid_documents, shared/priced_contracts
WITH decided AS (
    SELECT lot_id, contract_number, contract_sum,
           CASE WHEN incomplete OR contract_number IS NULL OR customer_company_id IS NULL
                     OR provider_company_id IS NULL OR contract_sum IS NULL THEN 'BAD_ROW'
                WHEN already_sent THEN 'ALREADY_SENT'
                WHEN NOT EXISTS (FROM valid_documents AS document
                                 WHERE document.contract_number = complaint.contract_number)
                    THEN 'NO_DOC'
                WHEN NOT patchable THEN 'BAD_PAYLOAD'
                ELSE 'READY' END AS outcome
    FROM advance_complaints AS complaint
    JOIN lot_checks USING (lot_id)
)
SELECT lot_id, contract_number, outcome, advance, vat
FROM decided
LEFT JOIN (SELECT DISTINCT contract_sum, advance, vat FROM priced_contracts) AS priced
    ON priced.contract_sum = decided.contract_sum AND outcome = 'READY'
