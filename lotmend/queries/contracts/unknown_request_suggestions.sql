WITH spellings AS (
    SELECT contract_number,
           upper(regexp_replace(
               contract_number, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS plain,
           translate(plain, 'АВЕЁКМНОРСТУХЎҚҲ', 'ABEEKMHOPCTYXYKX') AS look,
           translate(plain, 'АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯЎҚҒҲ',
                            'ABVGDEEJZIYKLMNOPRSTUFXCCSSIEUAOQGH') AS sound
    FROM (SELECT contract_number FROM contracts UNION SELECT contract_number FROM contract_requests)
), known AS (
    FROM spellings SEMI JOIN contracts USING (contract_number)
)
SELECT request_pos, asked.contract_number, min(known.contract_number) AS suggestion,
       count(known.contract_number) AS candidate_count
FROM contract_requests AS asked
JOIN spellings USING (contract_number)
LEFT JOIN known ON known.look = spellings.look OR known.sound = spellings.sound
WHERE asked.contract_number NOT IN (SELECT contract_number FROM known)
GROUP BY ALL
