-- Distinct shipments and the latest price per purchase-order line.
SELECT po_id, po_ven_part_id, count(*) AS shipments, sum(shipped_qty)::BIGINT AS shipped_units,
       first(part_price ORDER BY posted_date DESC, part_price DESC)
           FILTER (part_price IS NOT NULL AND posted_date IS NOT NULL) AS last_price,
       max(posted_date) FILTER (part_price IS NOT NULL) AS last_posted
FROM (SELECT DISTINCT * FROM po_invoice_detail)
WHERE po_id IS NOT NULL AND po_ven_part_id IS NOT NULL AND shipped_qty > 0
GROUP BY ALL
