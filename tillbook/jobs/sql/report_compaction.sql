-- The stored report after the merges of five nights.
-- uses: migrated_report, report_rows, order_change_days
WITH changed AS (
    SELECT customer_order_id,
           coalesce(own_day BETWEEN DATE '2025-06-26' AND DATE '2025-06-30', false) AS own_change
    FROM order_change_days
    WHERE own_change OR parent_day BETWEEN DATE '2025-06-26' AND DATE '2025-06-30'
)
SELECT * FROM migrated_report kept
WHERE NOT EXISTS (
    FROM changed
    WHERE changed.customer_order_id = kept.customer_order_id
      AND (own_change OR kept.return_order_ind = 'Y')
)
UNION ALL
SELECT * FROM report_rows SEMI JOIN changed USING (customer_order_id)
