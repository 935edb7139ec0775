-- Lines of sales with their order's columns and their catalogued part.
-- uses: charged_lines
SELECT *
FROM charged_lines
JOIN customer_order USING (customer_order_id)
JOIN (SELECT location_part_stock_id, part_id FROM part_stock) USING (location_part_stock_id)
WHERE return_order_ind = 'N' AND part_id IS NOT NULL
