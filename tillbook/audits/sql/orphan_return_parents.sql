-- The best-matching earlier sale for each return without a parent, from all candidate pairs.
WITH orphans AS (
    FROM customer_order own
    WHERE return_order_ind = 'Y'
      AND NOT EXISTS (FROM customer_order WHERE customer_order_id = own.parent_customer_order_id)
), pairs AS (
    SELECT orphans.customer_order_id, sale.customer_order_id AS sale_id,
           sale.invoice_date AS sold_at, count(DISTINCT back.location_part_stock_id) AS shared
    FROM orphans
    JOIN order_detail back ON back.customer_order_id = orphans.customer_order_id
    JOIN (FROM customer_order JOIN order_detail USING (customer_order_id)) sale
      ON sale.customer_id = orphans.customer_id
     AND sale.location_part_stock_id = back.location_part_stock_id
    WHERE sale.return_order_ind = 'N'
      AND sale.invoice_date BETWEEN orphans.invoice_date - INTERVAL 90 DAY AND orphans.invoice_date
    GROUP BY ALL
)
SELECT customer_order_id,
       first(sale_id ORDER BY shared DESC, sold_at DESC, sale_id DESC) AS proposed_parent_id,
       coalesce(max(shared), 0) AS shared_stock, count(sale_id) AS candidates
FROM orphans
LEFT JOIN pairs USING (customer_order_id)
GROUP BY customer_order_id
