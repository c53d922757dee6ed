SELECT from_method, method AS to_method, count(*) AS transition_count,
       count(DISTINCT lot_id) AS lot_count, avg(micros) / 1e6 AS mean_seconds
FROM (
    SELECT *, lag(method) OVER lot AS from_method,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER lot AS micros
    FROM lot_history
    WHERE lot_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW lot AS (PARTITION BY lot_id ORDER BY created_at, history_id)
)
WHERE micros IS NOT NULL
GROUP BY ALL
