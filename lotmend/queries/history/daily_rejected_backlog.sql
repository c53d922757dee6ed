-- uses: shared/messages
WITH spans AS (
    SELECT is_rejection, CAST(created_at AS DATE) AS since,
           CAST(lead(created_at) OVER (PARTITION BY lot_id ORDER BY created_at, history_id) AS DATE)
               AS until
    FROM messages
    WHERE lot_id IS NOT NULL AND created_at IS NOT NULL
), days AS (
    SELECT log_date, count(since) AS backlog
    FROM (SELECT DISTINCT since AS log_date FROM spans)
    LEFT JOIN (SELECT * FROM spans WHERE is_rejection)
        ON since <= log_date AND log_date < coalesce(until, DATE 'infinity')
    GROUP BY log_date
)
SELECT *, backlog - lag(backlog, 1, 0) OVER (ORDER BY log_date) AS net_change
FROM days
