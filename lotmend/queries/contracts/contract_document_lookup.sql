-- uses: shared/valid_documents
SELECT request_pos, contract_number,
       (SELECT min(doc_id) FROM valid_documents AS document
        WHERE document.contract_number = request.contract_number) AS doc_id,
       (SELECT count(*) FROM contract_documents AS document
        WHERE document.contract_number = request.contract_number) AS document_count
FROM contract_requests AS request
