-- uses: shared/messages
SELECT trim(regexp_replace(
           regexp_replace(lower(coalesce(answer ->> '$.PAYLOAD.MSG', '')), '[0-9]+', '#', 'g'),
           '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS reason,
       count(*) AS message_count, count(DISTINCT lot_id) AS lot_count, max(created_at) AS last_seen
FROM messages
WHERE is_rejection
GROUP BY reason
