SELECT source_column, missing_value, count(*) AS row_count
FROM (
    SELECT 'lot_history.lot_id' AS source_column, CAST(lot_id AS VARCHAR) AS missing_value
    FROM lot_history ANTI JOIN lots USING (lot_id)
    UNION ALL
    SELECT 'error_info.lot_id', CAST(lot_id AS VARCHAR)
    FROM error_info ANTI JOIN lots USING (lot_id)
    UNION ALL
    SELECT 'contracts.lot_id', CAST(contracts.lot_id AS VARCHAR)
    FROM contracts ANTI JOIN lots ON lots.new_lot_id = contracts.lot_id
    UNION ALL
    SELECT 'contracts.deal_id', CAST(deal_id AS VARCHAR)
    FROM contracts ANTI JOIN deals ON deals.id = deal_id
    UNION ALL
    SELECT 'contract_documents.contract_number', contract_number
    FROM contract_documents ANTI JOIN contracts USING (contract_number)
    UNION ALL
    SELECT 'contract_requests.contract_number', contract_number
    FROM contract_requests ANTI JOIN contracts USING (contract_number)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
