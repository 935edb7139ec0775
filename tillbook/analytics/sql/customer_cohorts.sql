-- Retention and spend by month of first sale.
-- uses: reportable_orders
WITH sales AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM reportable_orders
    WHERE return_order_ind = 'N' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS members FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, customers / members AS retention,
       coalesce(sum(total_price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS spend
FROM sales
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, members
