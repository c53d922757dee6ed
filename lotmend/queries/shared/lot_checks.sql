-- uses: shared/messages, shared/newest_results, shared/checked_results
-- What a resend needs to know about each lot that has a result.
SELECT result.lot_id, last.method AS last_method, last.already_sent,
       result.request IS NULL OR result.created_at IS NULL AS incomplete,
       coalesce(NOT broken
                AND json_type(document, '$.PAYLOAD.GRAFICS[0]') = 'OBJECT'
                AND json_type(document, '$.PAYLOAD.SPECIFICATIONS[0]') = 'OBJECT'
                AND length(document ->> '$.PAYLOAD.LINKS[#-1].LINK') >= 2, false) AS patchable
FROM newest_results AS result
JOIN checked_results USING (history_id)
JOIN messages AS last ON last.lot_id = result.lot_id AND last.age = 1
