-- Sold lines priced far from their part's lower median.
-- uses: sold_lines
WITH priced AS (
    SELECT customer_order_detail_id, part_id, charged_price::DECIMAL(18, 2) AS unit_price
    FROM sold_lines
    WHERE unit_price > 0
), medians AS (
    SELECT part_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS part_lines
    FROM priced
    GROUP BY part_id
)
SELECT customer_order_detail_id, part_id, unit_price, median_price, part_lines
FROM priced
JOIN medians USING (part_id)
WHERE part_lines >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
