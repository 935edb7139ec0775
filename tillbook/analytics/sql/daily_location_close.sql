-- Each store's figures per day.
-- uses: report_line_facts
SELECT location_code, invoice_date::DATE AS invoice_day,
       count(DISTINCT customer_order_id) FILTER (NOT is_return) AS sale_orders,
       count(DISTINCT customer_order_id) FILTER (is_return) AS return_orders,
       coalesce(sum(revenue) FILTER (NOT is_return), 0)::DECIMAL(18, 2) AS sale_revenue,
       coalesce(sum(revenue) FILTER (is_return), 0)::DECIMAL(18, 2) AS return_revenue,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS net_cost,
       (sale_revenue + return_revenue - net_cost)::DECIMAL(18, 2) AS margin,
       count(*) - count(cost) AS uncosted_lines
FROM report_line_facts
GROUP BY location_code, invoice_day
