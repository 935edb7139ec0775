-- Margins by month, store and sourcing, with subtotals.
-- uses: report_line_facts
SELECT (3 - grouping(invoice_month) - grouping(location_code) - grouping(sourcing))::INT AS depth,
       invoice_month, location_code, sourcing, count(DISTINCT customer_order_id) AS orders,
       sum(revenue)::DECIMAL(18, 2) AS revenue, sum(cost)::DECIMAL(18, 2) AS cost,
       sum(revenue - cost)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin_rate
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month FROM report_line_facts)
WHERE revenue IS NOT NULL AND cost IS NOT NULL
GROUP BY ROLLUP (invoice_month, location_code, sourcing)
HAVING count(*) > 0
