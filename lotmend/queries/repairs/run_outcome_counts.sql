-- uses: repairs/resend_results, repairs/dispatch_pending, repairs/repair_lot_status
SELECT job, outcome, count(found) AS row_count
FROM (
    VALUES ('resend', 'NO_CANDIDATE'), ('resend', 'BAD_ROW'), ('resend', 'ALREADY_SENT'),
           ('resend', 'NO_DOC'), ('resend', 'BAD_PAYLOAD'), ('resend', 'READY'),
           ('dispatch', 'READY'), ('dispatch', 'NO_LOT'), ('status', 'READY')
) AS counters (job, outcome)
LEFT JOIN (
    SELECT 'resend' AS job, outcome, true AS found FROM resend_results
    UNION ALL SELECT 'dispatch', outcome, true FROM dispatch_pending
    UNION ALL SELECT 'status', 'READY', true FROM repair_lot_status
) USING (job, outcome)
GROUP BY job, outcome
