-- Weekly sales per store by how far they have been delivered.
-- uses: reportable_orders
WITH states AS (
    SELECT customer_order_id,
           CASE WHEN bool_or(code IN ('FD', 'PU')) THEN 'delivered'
                WHEN bool_or(code = 'PD') THEN 'partial' ELSE 'waiting' END AS state
    FROM order_delivery
    LEFT JOIN code_lookup ON kind = 'delivery_status' AND code_id = delivery_status_id
    GROUP BY customer_order_id
)
SELECT location_id, date_trunc('week', invoice_date)::DATE AS week_start,
       count(*) FILTER (state = 'delivered') AS delivered_orders,
       count(*) FILTER (state = 'partial') AS partial_orders,
       count(*) FILTER (state = 'waiting') AS waiting_orders,
       count(*) FILTER (state IS NULL) AS untracked_orders,
       coalesce(sum(total_price::DECIMAL(18, 2)) FILTER (state IS DISTINCT FROM 'delivered'), 0)
           ::DECIMAL(18, 2) AS open_amount
FROM reportable_orders
LEFT JOIN states USING (customer_order_id)
WHERE return_order_ind = 'N'
GROUP BY ALL
