-- Special orders with their transfers and the lines of the transfer orders.
SELECT so_special_order_id, customer_order_id, customer_order_detail_id,
       part_interstore_transfer_id, sender.location_id AS from_location_id, ipo_id,
       coalesce(receive_complete_ind = 'Y', false) AS received,
       coalesce(CASE WHEN received THEN ipo_number END, '-') AS po_no,
       coalesce(part_price, sender.buy_price) AS unit_cost
FROM special_order
JOIN store_transfer USING (so_special_order_id)
JOIN part_stock sender ON sender.location_part_stock_id = from_location_part_stock_id
LEFT JOIN ipo_line USING (part_interstore_transfer_id)
