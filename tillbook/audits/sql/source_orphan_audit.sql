-- Null and dangling ids on each link.
WITH links(table_name, column_name, row_count, filled_rows, strays) AS (
    SELECT 'customer_order', 'parent_customer_order_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT customer_order_id FROM customer_order))
    FROM (SELECT parent_customer_order_id AS id FROM customer_order)
    UNION ALL
    SELECT 'customer_order', 'order_status_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT code_id FROM code_lookup WHERE kind = 'order_status'))
    FROM (SELECT order_status_id AS id FROM customer_order)
    UNION ALL
    SELECT 'customer_order', 'location_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT code_id FROM code_lookup WHERE kind = 'location'))
    FROM (SELECT location_id AS id FROM customer_order)
    UNION ALL
    SELECT 'order_detail', 'customer_order_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT customer_order_id FROM customer_order))
    FROM (SELECT customer_order_id AS id FROM order_detail)
    UNION ALL
    SELECT 'order_detail', 'location_part_stock_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT location_part_stock_id FROM part_stock))
    FROM (SELECT location_part_stock_id AS id FROM order_detail)
    UNION ALL
    SELECT 'order_delivery', 'customer_order_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT customer_order_id FROM customer_order))
    FROM (SELECT customer_order_id AS id FROM order_delivery)
    UNION ALL
    SELECT 'order_delivery', 'delivery_status_id', count(*), count(id),
           list(id) FILTER (
               id NOT IN (SELECT code_id FROM code_lookup WHERE kind = 'delivery_status')
           )
    FROM (SELECT delivery_status_id AS id FROM order_delivery)
    UNION ALL
    SELECT 'special_order', 'customer_order_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT customer_order_id FROM customer_order))
    FROM (SELECT customer_order_id AS id FROM special_order)
    UNION ALL
    SELECT 'special_order', 'customer_order_detail_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT customer_order_detail_id FROM order_detail))
    FROM (SELECT customer_order_detail_id AS id FROM special_order)
    UNION ALL
    SELECT 'special_order', 'po_ven_part_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT po_ven_part_id FROM po_line))
    FROM (SELECT po_ven_part_id AS id FROM special_order)
    UNION ALL
    SELECT 'po_line', 'vendor_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT code_id FROM code_lookup WHERE kind = 'vendor'))
    FROM (SELECT vendor_id AS id FROM po_line)
    UNION ALL
    SELECT 'po_invoice_detail', 'po_ven_part_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT po_ven_part_id FROM po_line))
    FROM (SELECT po_ven_part_id AS id FROM po_invoice_detail)
    UNION ALL
    SELECT 'store_transfer', 'so_special_order_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT so_special_order_id FROM special_order))
    FROM (SELECT so_special_order_id AS id FROM store_transfer)
    UNION ALL
    SELECT 'store_transfer', 'from_location_part_stock_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT location_part_stock_id FROM part_stock))
    FROM (SELECT from_location_part_stock_id AS id FROM store_transfer)
    UNION ALL
    SELECT 'ipo_line', 'part_interstore_transfer_id', count(*), count(id),
           list(id) FILTER (id NOT IN (SELECT part_interstore_transfer_id FROM store_transfer))
    FROM (SELECT part_interstore_transfer_id AS id FROM ipo_line)
)
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_rows,
       coalesce(list_count(strays), 0) AS dangling_rows,
       coalesce(list_unique(strays), 0)::BIGINT AS dangling_ids
FROM links
