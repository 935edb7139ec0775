-- The stored report after one merge for all missed days.
-- uses: migrated_report, report_rows, order_change_days, refreshed_days
WITH missed AS (
    SELECT business_date FROM refreshed_days WHERE NOT refreshed
), changed AS (
    SELECT customer_order_id, coalesce(own_day IN (FROM missed), false) AS own_change
    FROM order_change_days
    WHERE own_day IN (FROM missed) OR parent_day IN (FROM missed)
)
SELECT * FROM migrated_report kept
WHERE NOT EXISTS (
    FROM changed
    WHERE changed.customer_order_id = kept.customer_order_id
      AND (own_change OR kept.return_order_ind = 'Y')
)
UNION ALL
SELECT * FROM report_rows SEMI JOIN changed USING (customer_order_id)
