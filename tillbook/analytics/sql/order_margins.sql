-- The margin of each reported sale after its returns.
-- uses: report_line_facts
WITH totals AS (
    SELECT customer_order_id, parent_customer_order_id, is_return,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(cost), 0)::DECIMAL(18, 2) AS cost,
           count(*) FILTER (units > 0 AND revenue < cost) AS below_cost_lines
    FROM report_line_facts
    JOIN customer_order USING (customer_order_id)
    GROUP BY ALL
)
SELECT sale.customer_order_id, sale.revenue, sale.cost, sale.below_cost_lines,
       count(back.customer_order_id) AS return_orders,
       coalesce(sum(back.revenue), 0)::DECIMAL(18, 2) AS return_revenue,
       coalesce(sum(back.cost), 0)::DECIMAL(18, 2) AS return_cost,
       (sale.revenue + return_revenue - sale.cost - return_cost)::DECIMAL(18, 2) AS margin
FROM totals sale
LEFT JOIN totals back ON back.is_return AND back.parent_customer_order_id = sale.customer_order_id
WHERE NOT sale.is_return
GROUP BY sale.customer_order_id, sale.revenue, sale.cost, sale.below_cost_lines
