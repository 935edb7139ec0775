-- The stored report in the current layout.
SELECT part_id, part_no, order_number, total_price, discount, buy_price, sale_price, quantity,
       discount_amount, invoice_date, po_no, invoice_number, vendor_name, vendor_id, action_type,
       is_special_order, location_code,
       stored_report.customer_id AS customer_order_id,
       stored_report.customer_order_id AS customer_id,
       order_status_code, delivery_status_code, return_order_ind, return_order_status,
       NULL::VARCHAR AS customer_lvl, NULL::DOUBLE AS base_sale_price_of_part
FROM stored_report
