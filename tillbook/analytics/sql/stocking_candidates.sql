-- Parts that a store keeps special-ordering.
-- uses: sold_lines
SELECT location_id, part_id,
       count(DISTINCT customer_order_id) FILTER (is_special_order = 'Y') AS special_orders,
       count(DISTINCT customer_id) FILTER (is_special_order = 'Y') AS special_customers,
       (sum(quantity) FILTER (is_special_order = 'Y'))::BIGINT AS special_units,
       special_units / sum(quantity) AS special_share
FROM sold_lines
WHERE quantity > 0 AND is_special_order IN ('Y', 'N') AND location_id IS NOT NULL
GROUP BY location_id, part_id
HAVING special_orders >= 3 AND special_customers >= 2
