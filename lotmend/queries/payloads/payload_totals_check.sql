-- uses: shared/newest_payloads, shared/payload_items
WITH stated AS (
    SELECT lot_id,
           coalesce(CASE WHEN json_type(payload, '$.SUMMA') LIKE '%BIGINT'
                         THEN TRY_CAST(payload ->> '$.SUMMA' AS BIGINT) END, 0) AS total,
           coalesce(CASE WHEN json_type(payload, '$.AVANS') LIKE '%BIGINT'
                         THEN TRY_CAST(payload ->> '$.AVANS' AS BIGINT) END, 0) AS advance
    FROM newest_payloads
), added AS (
    SELECT lot_id, total,
           coalesce(sum(amount) FILTER (part = 'SPECIFICATIONS'), 0)::BIGINT AS goods_total,
           coalesce(sum(amount) FILTER (part = 'GRAFICS'), 0)::BIGINT AS schedule_total,
           coalesce(sum(funded) FILTER (part = 'FINSRC'), 0)::BIGINT AS funding_total,
           stated.advance,
           coalesce(sum(items.advance) FILTER (part = 'GRAFICS'), 0)::BIGINT AS schedule_advance,
           coalesce(sum(items.advance) FILTER (part = 'FINSRC'), 0)::BIGINT AS funding_advance
    FROM stated
    LEFT JOIN payload_items AS items USING (lot_id)
    GROUP BY ALL
)
SELECT *,
       goods_total = total AND schedule_total = total AND funding_total = total
           AND schedule_advance = advance AND funding_advance = advance AS balanced
FROM added
