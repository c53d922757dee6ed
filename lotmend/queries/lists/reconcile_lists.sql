-- uses: lists/list_only_in_first, lists/list_only_in_second
SELECT pair_id, 'ONLY_FIRST' AS side, pos, value FROM list_only_in_first
UNION ALL
SELECT pair_id, 'ONLY_SECOND', pos, value FROM list_only_in_second
