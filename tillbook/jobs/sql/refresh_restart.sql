-- Totals per order before and after a nightly merge.
-- uses: migrated_report, report_daily_refresh
SELECT phase, customer_order_id, count(*) AS report_rows,
       coalesce(sum(sale_price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS sale_amount,
       coalesce(sum(buy_price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS buy_amount
FROM (
    SELECT 'stopped' AS phase, * FROM migrated_report
    UNION ALL
    SELECT 'restarted', * FROM report_daily_refresh
)
GROUP BY ALL
