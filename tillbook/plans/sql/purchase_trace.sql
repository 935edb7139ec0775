-- Each special order with the shipments billed for it.
SELECT request.so_special_order_id, request.customer_order_id, request.customer_order_detail_id,
       bill.po_invoice_id, bill.invoice_number, bill.posted_date, bill.shipped_qty, bill.part_price,
       bought.po_no, vendor.code_id AS vendor_id, vendor.code AS vendor_name
FROM special_order request
LEFT JOIN (FROM po_invoice_detail WHERE shipped_qty > 0) bill
       ON bill.po_id = request.po_id AND bill.po_ven_part_id = request.po_ven_part_id
LEFT JOIN po_line bought
       ON bought.po_id = bill.po_id AND bought.po_ven_part_id = bill.po_ven_part_id
LEFT JOIN (FROM code_lookup WHERE kind = 'vendor') vendor ON vendor.code_id = bought.vendor_id
