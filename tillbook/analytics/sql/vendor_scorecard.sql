-- Purchase orders, shipments and spend per vendor.
WITH shipped AS (
    SELECT vendor_id, po_id, po_ven_part_id, count(shipped_qty) AS shipments,
           count(shipped_qty) - count(part_price) AS unpriced,
           sum((part_price * shipped_qty)::DECIMAL(18, 2)) AS spend
    FROM po_line
    LEFT JOIN (FROM po_invoice_detail WHERE shipped_qty > 0) USING (po_id, po_ven_part_id)
    GROUP BY ALL
)
SELECT vendor_id, code AS vendor_name, count(DISTINCT po_id) AS purchase_orders,
       count(*) AS po_lines, count(*) FILTER (shipments > 0) / count(*) AS shipped_rate,
       count(*) FILTER (shipments > 1) AS split_lines, sum(unpriced)::BIGINT AS unpriced_shipments,
       coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spend
FROM shipped
LEFT JOIN code_lookup ON kind = 'vendor' AND code_id = vendor_id
GROUP BY vendor_id, code
