-- The stores' closed days in which the nightly merge changes some order's revenue or cost.
-- uses: migrated_report, report_daily_refresh
WITH signed AS (
    SELECT is_after, location_code, invoice_date::DATE AS invoice_day, customer_order_id,
           CASE WHEN return_order_ind = 'Y' THEN -1 ELSE 1 END AS sign,
           sign * coalesce(sale_price::DECIMAL(18, 2), 0) AS revenue,
           sign * coalesce(buy_price::DECIMAL(18, 2), 0) AS cost
    FROM (
        SELECT 0 AS is_after, * FROM migrated_report
        UNION ALL
        SELECT 1, * FROM report_daily_refresh
    )
    WHERE invoice_date < DATE '2025-06-30'
), compared AS (
    SELECT *, sum(if(is_after = 1, revenue, -revenue)) OVER same_order <> 0
              OR sum(if(is_after = 1, cost, -cost)) OVER same_order <> 0 AS restated
    FROM signed
    WINDOW same_order AS (PARTITION BY location_code, invoice_day, customer_order_id)
)
SELECT location_code, invoice_day,
       count(DISTINCT customer_order_id) FILTER (restated) AS restated_orders,
       sum(if(is_after = 0, revenue, 0))::DECIMAL(18, 2) AS revenue_before,
       sum(if(is_after = 1, revenue, 0))::DECIMAL(18, 2) AS revenue_after,
       sum(if(is_after = 0, cost, 0))::DECIMAL(18, 2) AS cost_before,
       sum(if(is_after = 1, cost, 0))::DECIMAL(18, 2) AS cost_after
FROM compared
GROUP BY ALL
HAVING restated_orders > 0
