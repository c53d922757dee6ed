-- uses: shared/priced_contracts
SELECT contract_number, lot_id, contract_sum, rate, advance, vat
FROM priced_contracts
