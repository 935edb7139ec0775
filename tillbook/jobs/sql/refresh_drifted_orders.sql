-- The stored report after rebuilding the existing orders that have drifted.
-- uses: migrated_report, report_rows, report_drift_audit
WITH drifted AS (
    FROM report_drift_audit SEMI JOIN customer_order USING (customer_order_id) WHERE state <> 'same'
)
SELECT * FROM migrated_report ANTI JOIN drifted USING (customer_order_id)
UNION ALL
SELECT * FROM report_rows SEMI JOIN drifted USING (customer_order_id)
