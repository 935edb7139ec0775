-- Received transfers valued and netted per pair of stores.
-- uses: transfer_trace
WITH settled AS (
    SELECT from_location_id AS sender, location_id AS receiver,
           (unit_cost * quantity)::DECIMAL(18, 2) AS amount
    FROM transfer_trace
    JOIN order_detail USING (customer_order_id, customer_order_detail_id)
    JOIN customer_order USING (customer_order_id)
    WHERE received AND unit_cost IS NOT NULL AND quantity > 0 AND sender <> receiver
    QUALIFY row_number() OVER (
        PARTITION BY customer_order_detail_id
        ORDER BY part_interstore_transfer_id, unit_cost DESC, sender
    ) = 1
)
SELECT least(sender, receiver) AS location_a, greatest(sender, receiver) AS location_b,
       count(*) AS line_count,
       coalesce(sum(amount) FILTER (sender < receiver), 0)::DECIMAL(18, 2) AS a_to_b,
       coalesce(sum(amount) FILTER (sender > receiver), 0)::DECIMAL(18, 2) AS b_to_a,
       (a_to_b - b_to_a)::DECIMAL(18, 2) AS owed_to_a
FROM settled
GROUP BY location_a, location_b
