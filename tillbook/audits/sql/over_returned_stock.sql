-- Returned lines beyond what the parent order sold.
WITH counted AS (
    FROM order_detail WHERE quantity > 0 AND location_part_stock_id IS NOT NULL
), returned AS (
    SELECT customer_order_detail_id, parent_customer_order_id AS parent_order_id,
           location_part_stock_id, quantity,
           (SELECT coalesce(sum(sold.quantity), 0) FROM counted sold
            WHERE sold.customer_order_id = parent_customer_order_id
              AND sold.location_part_stock_id = back.location_part_stock_id)::BIGINT AS sold_units,
           sum(quantity) OVER (
               PARTITION BY parent_customer_order_id, location_part_stock_id
               ORDER BY invoice_date NULLS LAST, customer_order_detail_id
           )::BIGINT AS returned_so_far
    FROM counted back
    JOIN customer_order USING (customer_order_id)
    WHERE return_order_ind = 'Y'
      AND parent_customer_order_id IN (SELECT customer_order_id FROM customer_order)
)
SELECT * EXCLUDE quantity, least(returned_so_far - sold_units, quantity) AS excess_units
FROM returned
WHERE returned_so_far > sold_units
