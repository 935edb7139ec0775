-- Sets of three and four parts in at least five baskets.
-- uses: sold_lines
WITH baskets AS (
    SELECT DISTINCT customer_order_id, part_id FROM sold_lines
), twos AS (
    SELECT customer_order_id, a.part_id AS part_1, b.part_id AS part_2
    FROM baskets a JOIN baskets b USING (customer_order_id)
    WHERE a.part_id < b.part_id
    QUALIFY count(*) OVER (PARTITION BY part_1, part_2) >= 5
), threes AS (
    SELECT twos.*, part_id AS part_3
    FROM twos JOIN baskets USING (customer_order_id)
    WHERE part_2 < part_id
    QUALIFY count(*) OVER (PARTITION BY part_1, part_2, part_3) >= 5
)
SELECT part_1, part_2, part_3, NULL::BIGINT AS part_4, count(*) AS baskets FROM threes GROUP BY ALL
UNION ALL
SELECT part_1, part_2, part_3, part_id, count(*)
FROM threes JOIN baskets USING (customer_order_id)
WHERE part_3 < part_id
GROUP BY ALL
HAVING count(*) >= 5
