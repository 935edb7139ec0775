-- Pairs of parts in at least five baskets.
-- uses: sold_lines
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY part_id) AS orders
    FROM (SELECT DISTINCT customer_order_id, part_id FROM sold_lines)
)
SELECT a.part_id AS part_a, b.part_id AS part_b, count(*) AS together,
       a.orders AS orders_a, b.orders AS orders_b,
       together::DOUBLE * (SELECT count(DISTINCT customer_order_id) FROM baskets)
           / (a.orders * b.orders) AS lift
FROM baskets a
JOIN baskets b ON a.customer_order_id = b.customer_order_id AND a.part_id < b.part_id
GROUP BY a.part_id, b.part_id, a.orders, b.orders
HAVING count(*) >= 5
