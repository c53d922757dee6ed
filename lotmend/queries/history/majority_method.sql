SELECT totals.lot_id, message_count, method AS majority_method, votes AS majority_count
FROM (SELECT lot_id, count(*) AS message_count FROM lot_history GROUP BY ALL) AS totals
LEFT JOIN (SELECT lot_id, method, count(method) AS votes FROM lot_history GROUP BY ALL) AS methods
    ON methods.lot_id = totals.lot_id AND 2 * votes > message_count
WHERE totals.lot_id IS NOT NULL
