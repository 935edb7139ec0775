-- The migrated report with price level and list price looked up.
-- uses: migrated_report
WITH first_lines AS (
    SELECT customer_order_id, part_id, base_sale_price_of_part
    FROM order_detail JOIN part_stock USING (location_part_stock_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_order_id, part_id ORDER BY customer_order_detail_id
    ) = 1
)
SELECT kept.* REPLACE (
    header.customer_lvl AS customer_lvl,
    first_lines.base_sale_price_of_part AS base_sale_price_of_part
)
FROM migrated_report kept
LEFT JOIN customer_order own ON own.customer_order_id = kept.customer_order_id
LEFT JOIN customer_order header
       ON header.customer_order_id
          = if(kept.return_order_ind = 'Y', own.parent_customer_order_id, own.customer_order_id)
LEFT JOIN first_lines ON first_lines.customer_order_id = header.customer_order_id
                     AND first_lines.part_id = kept.part_id
