-- Returned lines with the parent order's lines for the same stock record.
SELECT back.customer_order_detail_id AS return_detail_id,
       sold.customer_order_detail_id AS parent_detail_id,
       back.customer_order_id AS return_order_id, sold.customer_order_id AS parent_order_id,
       back.location_part_stock_id, back.quantity AS returned_quantity,
       sold.quantity AS sold_quantity, sold.base_sale_price_of_part
FROM customer_order own
JOIN customer_order parent ON parent.customer_order_id = own.parent_customer_order_id
JOIN order_detail back ON back.customer_order_id = own.customer_order_id
JOIN order_detail sold ON sold.customer_order_id = parent.customer_order_id
                      AND sold.location_part_stock_id = back.location_part_stock_id
WHERE own.return_order_ind = 'Y'
