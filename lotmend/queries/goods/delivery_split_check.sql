-- uses: shared/payload_items
SELECT *
FROM (
    SELECT lot_id, line_no, goods_code, coalesce(quantity, 0) AS quantity,
           coalesce(list_sum(list_transform(
               json_extract(item, '$.SPLIT[*].TOVARAMOUNT'),
               lambda delivered: TRY_CAST(CAST(delivered AS VARCHAR) AS DECIMAL(28, 6)))), 0)
               AS split_quantity
    FROM payload_items
    WHERE part = 'SPECIFICATIONS'
)
WHERE quantity <> split_quantity
