-- Units sold and returned per part, and the median days until a return.
-- uses: sold_lines
WITH returned AS (
    SELECT part_id, sum(quantity) AS units,
           median(own.invoice_date::DATE - sold.invoice_date::DATE) AS median_days
    FROM order_detail back
    JOIN customer_order own USING (customer_order_id)
    JOIN (
        SELECT DISTINCT customer_order_id, location_part_stock_id, part_id, invoice_date
        FROM sold_lines
        WHERE quantity > 0
    ) sold ON sold.customer_order_id = own.parent_customer_order_id
          AND sold.location_part_stock_id = back.location_part_stock_id
    WHERE quantity > 0 AND return_order_ind = 'Y'
    GROUP BY part_id
), totals AS (
    SELECT part_id, sum(quantity)::BIGINT AS sold_units
    FROM sold_lines
    WHERE quantity > 0
    GROUP BY part_id
)
SELECT part_id, sold_units, coalesce(units, 0)::BIGINT AS returned_units,
       returned_units / sold_units AS return_rate, median_days
FROM totals
LEFT JOIN returned USING (part_id)
