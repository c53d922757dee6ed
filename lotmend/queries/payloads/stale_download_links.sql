-- uses: shared/newest_payloads, shared/valid_documents
SELECT lot_id, contract_number, old_link, min(proper) AS new_link
FROM (
    SELECT *, 'https://files.example/contract?fileId=' || doc_id || '&lang=' || right(old_link, 2)
                  AS proper
    FROM (
        SELECT lot_id, payload ->> '$.CONTRACTNUM' AS contract_number,
               payload ->> '$.LINKS[#-1].LINK' AS old_link
        FROM newest_payloads
        WHERE json_type(payload, '$.CONTRACTNUM') = 'VARCHAR'
          AND json_type(payload, '$.LINKS[#-1].LINK') = 'VARCHAR'
    )
    JOIN valid_documents USING (contract_number)
    WHERE length(old_link) >= 2
)
GROUP BY lot_id, contract_number, old_link
HAVING NOT bool_or(proper = old_link)
