-- The rows that one nightly refresh deletes and inserts.
-- uses: migrated_report, report_rows, affected_orders
SELECT if(own_change, 'delete_own', 'delete_parent') AS change_type, migrated_report.*
FROM migrated_report
JOIN affected_orders USING (customer_order_id)
WHERE own_change OR return_order_ind = 'Y'
UNION ALL
SELECT 'insert', * FROM report_rows SEMI JOIN affected_orders USING (customer_order_id)
