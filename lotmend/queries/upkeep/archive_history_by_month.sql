SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS log_month, count(*) AS row_count,
       count(DISTINCT lot_id) AS lot_count, min(history_id) AS first_history_id,
       max(history_id) AS last_history_id
FROM lot_history
GROUP BY log_month
