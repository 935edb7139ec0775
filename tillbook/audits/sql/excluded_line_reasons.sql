-- The first reason for which each unreported line is left out.
-- uses: report_detail
SELECT item.customer_order_detail_id, item.customer_order_id, CASE
    WHEN own.customer_order_id IS NULL THEN 'order'
    WHEN NOT EXISTS (
        FROM code_lookup
        WHERE kind = 'order_status' AND code_id = own.order_status_id AND code IN ('PR', 'RR', 'CR')
    ) THEN 'status'
    WHEN coalesce(own.return_order_ind, '') NOT IN ('Y', 'N')
      OR coalesce(own.is_special_order, '') NOT IN ('Y', 'N') THEN 'flags'
    WHEN NOT EXISTS (
        FROM code_lookup WHERE kind = 'order_status' AND code_id = header.order_status_id
    ) THEN 'parent'
    WHEN own.is_special_order IS DISTINCT FROM header.is_special_order THEN 'parent_flag'
    WHEN own.is_special_order = 'Y' AND coalesce(header.action_type, '') NOT IN ('P', 'I')
        THEN 'action_type'
    WHEN own.return_order_ind = 'Y' AND NOT EXISTS (
        FROM order_detail sold
        WHERE sold.customer_order_id = header.customer_order_id
          AND sold.location_part_stock_id = item.location_part_stock_id
    ) THEN 'parent_line'
    WHEN NOT EXISTS (
        FROM order_delivery delivery
        JOIN code_lookup ON kind = 'delivery_status' AND code_id = delivery_status_id
        WHERE delivery.customer_order_id = header.customer_order_id
    ) THEN 'delivery'
    WHEN stock.part_id IS NULL THEN 'part'
    WHEN NOT EXISTS (FROM code_lookup WHERE kind = 'location' AND code_id = own.location_id)
        THEN 'location'
    ELSE 'sourcing' END AS reason
FROM order_detail item
LEFT JOIN part_stock stock ON stock.location_part_stock_id = item.location_part_stock_id
LEFT JOIN customer_order own ON own.customer_order_id = item.customer_order_id
LEFT JOIN customer_order header
       ON header.customer_order_id
          = if(own.return_order_ind = 'Y', own.parent_customer_order_id, own.customer_order_id)
WHERE item.customer_order_detail_id NOT IN (SELECT customer_order_detail_id FROM report_detail)
