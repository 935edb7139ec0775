-- The stored report after the nightly merge.
-- uses: migrated_report, report_rows, affected_orders
SELECT * FROM migrated_report kept
WHERE NOT EXISTS (
    FROM affected_orders affected
    WHERE affected.customer_order_id = kept.customer_order_id
      AND (own_change OR kept.return_order_ind = 'Y')
)
UNION ALL
SELECT * FROM report_rows SEMI JOIN affected_orders USING (customer_order_id)
