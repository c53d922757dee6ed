-- uses: shared/payload_items
WITH lines AS (
    SELECT lot_id, line_no, goods_code, price
    FROM payload_items
    WHERE part = 'SPECIFICATIONS' AND price > 0
), usual AS (
    SELECT goods_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS line_count
    FROM lines
    GROUP BY goods_code
)
SELECT lot_id, line_no, goods_code, price, median_price, line_count
FROM lines
JOIN usual USING (goods_code)
WHERE line_count >= 5 AND (price > 3 * median_price::HUGEINT OR 3 * price::HUGEINT < median_price)
