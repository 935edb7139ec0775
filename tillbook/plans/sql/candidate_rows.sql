-- Every report row under loosely compared flags, with its line, sourcing and cost basis.
-- "exact" tells whether the row also stands when flags compare exactly, and exact_po_no
-- what its po_no is then.
-- uses: purchase_trace
WITH orders AS (
    SELECT customer_order.*, status.code AS status_code,
           translate(rtrim(status.code, ' '), 'prc', 'PRC') AS status_key,
           translate(rtrim(return_order_ind, ' '), 'yn', 'YN') AS return_key,
           translate(rtrim(is_special_order, ' '), 'yn', 'YN') AS special_key,
           translate(rtrim(action_type, ' '), 'pi', 'PI') AS action_key
    FROM customer_order
    JOIN code_lookup status ON status.kind = 'order_status' AND status.code_id = order_status_id
), pairs AS (
    SELECT own, own AS origin, item, item AS origin_item
    FROM orders own
    JOIN order_detail item ON item.customer_order_id = own.customer_order_id
    WHERE own.return_key = 'N'
    UNION ALL
    SELECT own, origin, item, origin_item
    FROM orders own
    JOIN orders origin ON origin.customer_order_id = own.parent_customer_order_id
                      AND origin.special_key = own.special_key
    JOIN order_detail item ON item.customer_order_id = own.customer_order_id
    JOIN order_detail origin_item
      ON origin_item.customer_order_id = origin.customer_order_id
     AND origin_item.location_part_stock_id = item.location_part_stock_id
    WHERE own.return_key = 'Y'
), supplied AS (
    SELECT pairs.*, 'stock' AS sourcing, 'stock' AS cost_basis, item.buy_price AS unit_cost
    FROM pairs
    WHERE origin.special_key = 'N'
    UNION ALL BY NAME
    SELECT pairs.*, 'purchase' AS sourcing,
           CASE WHEN part_price IS NOT NULL THEN 'invoice'
                WHEN item.lpo_price > 0 THEN 'quote' ELSE 'line' END AS cost_basis,
           CASE cost_basis WHEN 'invoice' THEN part_price
                           WHEN 'quote' THEN item.lpo_price ELSE item.buy_price END AS unit_cost,
           po_no, po_no AS exact_po_no, invoice_number, vendor_name, vendor_id
    FROM pairs
    JOIN purchase_trace trace
      ON trace.customer_order_id = origin.customer_order_id
     AND trace.customer_order_detail_id = origin_item.customer_order_detail_id
    WHERE origin.special_key = 'Y' AND origin.action_key = 'P'
    UNION ALL BY NAME
    SELECT pairs.*, 'transfer' AS sourcing,
           if(part_price IS NULL, 'sending_stock', 'transfer') AS cost_basis,
           coalesce(part_price, sender.buy_price) AS unit_cost,
           coalesce(if(rtrim(receive_complete_ind, ' ') IN ('Y', 'y'), ipo_number, NULL), '-')
               AS po_no,
           coalesce(if(receive_complete_ind = 'Y', ipo_number, NULL), '-') AS exact_po_no
    FROM pairs
    JOIN special_order request
      ON request.customer_order_id = origin.customer_order_id
     AND request.customer_order_detail_id = origin_item.customer_order_detail_id
    JOIN store_transfer USING (so_special_order_id)
    JOIN part_stock sender ON sender.location_part_stock_id = from_location_part_stock_id
    LEFT JOIN ipo_line USING (part_interstore_transfer_id)
    WHERE origin.special_key = 'Y' AND origin.action_key = 'I'
)
SELECT stock.part_id, stock.part_no, own.order_number, own.total_price,
       if(own.return_key = 'Y', 0 - item.discount, item.discount) AS discount,
       unit_cost * item.quantity AS buy_price,
       if(item.updated_sale_price > 0, item.updated_sale_price, item.sale_price) * item.quantity
           AS sale_price,
       item.quantity, own.discount_amount, origin.invoice_date,
       po_no, invoice_number, vendor_name, vendor_id,
       origin.action_type, origin.is_special_order, store.code AS location_code,
       own.customer_order_id, own.customer_id, origin.status_code AS order_status_code,
       progress.code AS delivery_status_code, own.return_order_ind,
       if(own.return_key = 'Y', own.status_code, NULL) AS return_order_status,
       origin.customer_lvl, origin_item.base_sale_price_of_part,
       item.customer_order_detail_id, sourcing, cost_basis, exact_po_no,
       own.status_code = own.status_key AND own.return_order_ind = own.return_key
           AND own.is_special_order = own.special_key
           AND origin.is_special_order = origin.special_key
           AND (sourcing = 'stock' OR origin.action_type = origin.action_key) AS exact
FROM supplied
JOIN part_stock stock ON stock.location_part_stock_id = item.location_part_stock_id
JOIN order_delivery delivery ON delivery.customer_order_id = origin.customer_order_id
JOIN code_lookup progress
  ON progress.kind = 'delivery_status' AND progress.code_id = delivery.delivery_status_id
JOIN code_lookup store ON store.kind = 'location' AND store.code_id = own.location_id
WHERE own.status_key IN ('PR', 'RR', 'CR') AND stock.part_id IS NOT NULL
