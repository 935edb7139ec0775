-- Bought-in sales billed after their last edit.
SELECT customer_order_id, count(*) AS late_rows, max(posted_date) AS last_posted,
       (max(posted_date)::DATE - modified_date::DATE)::INT AS days_late
FROM customer_order
JOIN (SELECT DISTINCT customer_order_id, po_id, po_ven_part_id FROM special_order)
    USING (customer_order_id)
JOIN po_invoice_detail USING (po_id, po_ven_part_id)
WHERE return_order_ind = 'N' AND is_special_order = 'Y' AND action_type = 'P'
  AND shipped_qty > 0 AND posted_date::DATE > modified_date::DATE
GROUP BY customer_order_id, modified_date
