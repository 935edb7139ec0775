-- Charged against list prices, by customer level and month.
-- uses: reportable_orders, charged_lines
SELECT upper(trim(customer_lvl, ' ')) AS customer_level,
       date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS line_count,
       count(*) FILTER (updated_sale_price > 0) AS overridden_lines,
       sum((charged_price * quantity)::DECIMAL(18, 2))::DECIMAL(18, 2) AS charged_amount,
       sum((base_sale_price_of_part * quantity)::DECIMAL(18, 2))::DECIMAL(18, 2) AS base_amount,
       charged_amount::DOUBLE / nullif(base_amount, 0)::DOUBLE AS realisation
FROM reportable_orders
JOIN charged_lines USING (customer_order_id)
WHERE return_order_ind = 'N' AND charged_price IS NOT NULL AND quantity > 0
  AND base_sale_price_of_part > 0
GROUP BY customer_level, invoice_month
