-- Orders in a status that the report shows.
SELECT * FROM customer_order
WHERE order_status_id IN (
    SELECT code_id FROM code_lookup WHERE kind = 'order_status' AND code IN ('PR', 'RR', 'CR')
)
