-- Fresh rows for all orders, plus the stored rows that no order claims.
-- uses: report_rows, migrated_report
SELECT * FROM report_rows
UNION ALL
SELECT * FROM migrated_report ANTI JOIN customer_order USING (customer_order_id)
