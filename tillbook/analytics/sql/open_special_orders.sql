-- Special orders still waiting for goods.
-- uses: reportable_orders
SELECT * FROM (
    SELECT so_special_order_id, customer_order_id, location_id, CASE action_type
        WHEN 'P' THEN CASE
            WHEN po_id IS NULL OR po_ven_part_id IS NULL THEN 'not_ordered'
            WHEN NOT EXISTS (
                FROM po_invoice_detail bill
                WHERE bill.po_id = request.po_id AND bill.po_ven_part_id = request.po_ven_part_id
                  AND shipped_qty > 0
            ) THEN 'not_shipped' END
        WHEN 'I' THEN CASE
            WHEN NOT EXISTS (
                FROM store_transfer sent
                WHERE sent.so_special_order_id = request.so_special_order_id
            ) THEN 'no_transfer'
            WHEN NOT EXISTS (
                FROM store_transfer sent JOIN ipo_line USING (part_interstore_transfer_id)
                WHERE sent.so_special_order_id = request.so_special_order_id
                  AND receive_complete_ind = 'Y'
            ) THEN 'not_received' END
        END AS stage,
        (DATE '2025-06-30' - invoice_date::DATE)::INT AS age_days
    FROM special_order request
    JOIN reportable_orders USING (customer_order_id)
    WHERE return_order_ind = 'N' AND is_special_order = 'Y'
)
WHERE stage IS NOT NULL
