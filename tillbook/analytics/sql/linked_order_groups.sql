-- Connected orders, found by passing the lowest id along the links until nothing changes.
WITH RECURSIVE documents AS (
    SELECT customer_order_id AS one, min(customer_order_id) OVER (PARTITION BY paper) AS other
    FROM (
        SELECT 'purchase ' || po_id AS paper, customer_order_id FROM special_order
        UNION
        SELECT 'transfer ' || ipo_id, customer_order_id
        FROM special_order
        JOIN store_transfer USING (so_special_order_id)
        JOIN ipo_line USING (part_interstore_transfer_id)
    )
    SEMI JOIN customer_order USING (customer_order_id)
    WHERE paper IS NOT NULL
), links AS (
    FROM documents
    UNION
    SELECT customer_order_id, parent_customer_order_id
    FROM customer_order
    WHERE parent_customer_order_id IN (SELECT customer_order_id FROM customer_order)
), both_ways AS MATERIALIZED (
    FROM links UNION SELECT other, one FROM links
), lowest(customer_order_id, group_id) USING KEY (customer_order_id) AS (
    SELECT customer_order_id, customer_order_id FROM customer_order
    UNION ALL
    SELECT other, min(told.group_id)
    FROM lowest told
    JOIN both_ways ON one = told.customer_order_id
    JOIN recurring.lowest held ON held.customer_order_id = other
    WHERE told.group_id < held.group_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_orders FROM lowest
