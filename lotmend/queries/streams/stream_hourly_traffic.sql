-- uses: shared/messages
SELECT date_trunc('hour', created_at) AS hour_start, method, count(*) AS message_count,
       count(*) FILTER (state = 3) AS rejected_count
FROM messages
WHERE created_at IS NOT NULL
GROUP BY ALL
