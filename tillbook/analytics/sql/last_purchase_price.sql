-- The latest vendor price known for each stock sale line's part.
-- uses: sold_lines
WITH prices AS (
    SELECT part_id, posted_date, max(part_price) AS price
    FROM po_invoice_detail
    JOIN special_order USING (po_id, po_ven_part_id)
    JOIN order_detail USING (customer_order_detail_id)
    JOIN part_stock USING (location_part_stock_id)
    WHERE shipped_qty > 0 AND part_price > 0 AND posted_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_order_detail_id, sale.part_id, price AS last_price, posted_date AS last_posted
FROM (FROM sold_lines WHERE is_special_order = 'N') sale
ASOF LEFT JOIN prices ON prices.part_id = sale.part_id AND sale.invoice_date >= posted_date
