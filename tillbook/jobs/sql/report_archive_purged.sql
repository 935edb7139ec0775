-- Where each stored row belongs once purged orders are archived.
-- uses: migrated_report
SELECT if(customer_order_id IS NOT NULL
          AND customer_order_id NOT IN (SELECT customer_order_id FROM customer_order),
          'archive', 'report') AS kept_in, *
FROM migrated_report
