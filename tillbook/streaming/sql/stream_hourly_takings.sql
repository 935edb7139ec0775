-- Sales and returns per store and hour.
-- uses: reportable_orders
SELECT location_id, date_trunc('hour', invoice_date) AS hour_start,
       count(*) FILTER (return_order_ind = 'N') AS sale_orders,
       count(*) FILTER (return_order_ind = 'Y') AS return_orders,
       coalesce(sum(total_price::DECIMAL(18, 2)) FILTER (return_order_ind = 'N'), 0)
           ::DECIMAL(18, 2) AS sale_total,
       coalesce(sum(total_price::DECIMAL(18, 2)) FILTER (return_order_ind = 'Y'), 0)
           ::DECIMAL(18, 2) AS return_total
FROM reportable_orders
WHERE invoice_date IS NOT NULL AND return_order_ind IN ('N', 'Y')
GROUP BY ALL
