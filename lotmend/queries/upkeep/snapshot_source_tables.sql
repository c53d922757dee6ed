WITH cells AS (
    SELECT 'lot_history' AS table_name, to_json(lot_history) AS cell FROM lot_history
    UNION ALL SELECT 'lots', to_json(lots) FROM lots
    UNION ALL SELECT 'contracts', to_json(contracts) FROM contracts
    UNION ALL SELECT 'deals', to_json(deals) FROM deals
    UNION ALL SELECT 'contract_documents', to_json(contract_documents) FROM contract_documents
    UNION ALL SELECT 'error_info', to_json(error_info) FROM error_info
)
SELECT table_name, column_name, count(cell) AS row_count,
       count(cell) - count(cell ->> column_name) AS null_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name)
WHERE table_name IN ('lot_history', 'lots', 'contracts', 'deals', 'contract_documents',
                     'error_info')
GROUP BY table_name, column_name
