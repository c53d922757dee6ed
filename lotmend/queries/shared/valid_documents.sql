SELECT contract_number, lower(doc_id) AS doc_id
FROM contract_documents
WHERE regexp_full_match(doc_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
