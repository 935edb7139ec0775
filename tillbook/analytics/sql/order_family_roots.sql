-- Families walked downwards from their roots; orders never reached are looping.
WITH RECURSIVE families(customer_order_id, root_order_id, depth) AS (
    SELECT customer_order_id, customer_order_id, 0
    FROM customer_order own
    WHERE NOT EXISTS (FROM customer_order WHERE customer_order_id = own.parent_customer_order_id)
    UNION ALL
    SELECT child.customer_order_id, root_order_id, depth + 1
    FROM families
    JOIN customer_order child ON child.parent_customer_order_id = families.customer_order_id
)
SELECT customer_order_id, root_order_id, depth, family_orders, root_order_id IS NULL AS looping
FROM customer_order
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_order_id) AS family_orders FROM families)
    USING (customer_order_id)
