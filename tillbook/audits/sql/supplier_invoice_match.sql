-- Units ordered and billed on each purchase-order line.
WITH ordered AS (
    SELECT po_id, po_ven_part_id, sum(quantity) AS units
    FROM (SELECT DISTINCT po_id, po_ven_part_id, customer_order_detail_id FROM special_order)
    JOIN order_detail USING (customer_order_detail_id)
    WHERE quantity > 0
    GROUP BY ALL
), billed AS (
    SELECT po_id, po_ven_part_id, sum(shipped_qty) AS units,
           count(*) - count(DISTINCT bill) AS repeats
    FROM po_invoice_detail bill
    WHERE shipped_qty > 0
    GROUP BY ALL
)
SELECT po_ven_part_id, coalesce(ordered.units, 0)::BIGINT AS ordered_units,
       coalesce(billed.units, 0)::BIGINT AS billed_units, coalesce(repeats, 0) AS repeated_rows,
       CASE WHEN billed_units = 0 THEN 'unbilled'
            WHEN billed_units < ordered_units THEN 'short'
            WHEN billed_units = ordered_units THEN 'matched'
            ELSE 'over' END AS state
FROM po_line
LEFT JOIN ordered USING (po_id, po_ven_part_id)
LEFT JOIN billed USING (po_id, po_ven_part_id)
