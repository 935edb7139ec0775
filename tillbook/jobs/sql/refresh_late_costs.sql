-- The stored report after rebuilding late-billed sales and their returns.
-- uses: migrated_report, report_rows, late_cost_orders
WITH changed AS (
    SELECT customer_order_id, true AS own_change FROM late_cost_orders
    UNION ALL
    SELECT customer_order_id, false
    FROM customer_order
    WHERE return_order_ind = 'Y'
      AND parent_customer_order_id IN (SELECT customer_order_id FROM late_cost_orders)
)
SELECT * FROM migrated_report kept
WHERE NOT EXISTS (
    FROM changed
    WHERE changed.customer_order_id = kept.customer_order_id
      AND (own_change OR kept.return_order_ind = 'Y')
)
UNION ALL
SELECT * FROM report_rows SEMI JOIN changed USING (customer_order_id)
