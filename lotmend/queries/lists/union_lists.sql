-- uses: shared/list_values
SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY side, pos) AS pos, value, side
FROM (
    FROM list_values
    QUALIFY row_number() OVER (PARTITION BY pair_id, value ORDER BY side, pos) = 1
)
