-- Orders edited on the business date, and returns of such orders.
-- uses: order_change_days
SELECT customer_order_id,
       own_day IS NOT DISTINCT FROM DATE '2025-06-30' AS own_change,
       parent_day IS NOT DISTINCT FROM DATE '2025-06-30' AS parent_change
FROM order_change_days
WHERE own_change OR parent_change
