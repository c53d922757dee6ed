SELECT member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(DISTINCT history_id) AS message_count, min(history_id) AS first_history_id
FROM (
    SELECT history_id, (CASE WHEN json_valid(request) THEN request END) -> '$.PAYLOAD' AS payload
    FROM lot_history
    WHERE method = 'RESULTAT'
), json_each(payload) AS member
WHERE starts_with(payload, '{')
GROUP BY ALL
