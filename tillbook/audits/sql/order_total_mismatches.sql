-- Orders whose total disagrees with their lines.
-- uses: charged_lines
SELECT customer_order_id, count(customer_order_detail_id) AS line_count,
       total_price::DECIMAL(18, 2) AS header_total,
       (coalesce(sum((charged_price * quantity)::DECIMAL(18, 2)), 0)
        - coalesce(sum(discount::DECIMAL(18, 2)), 0)
        - coalesce(discount_amount::DECIMAL(18, 2), 0))::DECIMAL(18, 2) AS expected_total,
       (header_total - expected_total)::DECIMAL(18, 2) AS difference
FROM customer_order
LEFT JOIN charged_lines USING (customer_order_id)
GROUP BY customer_order_id, total_price, discount_amount
HAVING difference IS DISTINCT FROM 0
