-- Billed against quoted prices, by vendor and month.
-- uses: purchase_trace
SELECT vendor_id, date_trunc('month', posted_date)::DATE AS posted_month, count(*) AS compared_rows,
       count(*) FILTER (part_price::DECIMAL(18, 2) > lpo_price::DECIMAL(18, 2)) AS dearer_rows,
       sum(lpo_price::DECIMAL(18, 2) * shipped_qty)::DECIMAL(18, 2) AS quoted_amount,
       sum(part_price::DECIMAL(18, 2) * shipped_qty)::DECIMAL(18, 2) AS invoiced_amount,
       (invoiced_amount - quoted_amount)::DOUBLE / nullif(quoted_amount, 0)::DOUBLE AS variance_rate
FROM purchase_trace
JOIN order_detail USING (customer_order_detail_id)
WHERE part_price IS NOT NULL AND lpo_price > 0
GROUP BY vendor_id, posted_month
