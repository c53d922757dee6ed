-- uses: shared/valid_documents
SELECT *
FROM (
    SELECT 'lot_to_new_lot' AS check_name, CAST(lot_id AS VARCHAR) AS key_value,
           count(DISTINCT new_lot_id) AS partner_count
    FROM lots GROUP BY ALL
    UNION ALL
    SELECT 'new_lot_to_lot', CAST(new_lot_id AS VARCHAR), count(DISTINCT lot_id)
    FROM lots GROUP BY ALL
    UNION ALL
    SELECT 'lot_to_status', CAST(lot_id AS VARCHAR), count(DISTINCT rmq_status)
    FROM lots GROUP BY ALL
    UNION ALL
    SELECT 'contract_to_lot', contract_number, count(DISTINCT lot_id) FROM contracts GROUP BY ALL
    UNION ALL
    SELECT 'contract_to_document', contract_number, count(DISTINCT doc_id)
    FROM valid_documents GROUP BY ALL
)
WHERE key_value IS NOT NULL AND partner_count > 1
