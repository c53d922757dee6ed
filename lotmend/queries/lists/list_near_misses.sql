-- uses: shared/list_values, lists/reconcile_lists
SELECT absent.pair_id, absent.side, absent.pos, absent.value, min(listed.value) AS other_value
FROM reconcile_lists AS absent
JOIN list_values AS listed
    ON listed.pair_id = absent.pair_id
   AND listed.side = CASE absent.side WHEN 'ONLY_FIRST' THEN 'second' ELSE 'first' END
   AND regexp_replace(lower(listed.value), '^0+([0-9])', '\1')
       = regexp_replace(lower(absent.value), '^0+([0-9])', '\1')
GROUP BY ALL
