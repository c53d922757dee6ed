-- uses: shared/newest_results
SELECT lot_id, history_id, created_at, request, result_count
FROM newest_results
JOIN (
    SELECT lot_id, count(*) AS result_count FROM lot_history WHERE method = 'RESULTAT' GROUP BY ALL
) USING (lot_id)
