-- The report reduced to one row per order line, with returns negative.
-- uses: report_detail
SELECT customer_order_detail_id, customer_order_id, customer_id, part_id, location_code,
       invoice_date, sign < 0 AS is_return, sourcing,
       sign * max(quantity)::BIGINT AS units,
       (sign * max(sale_price))::DECIMAL(18, 2) AS revenue,
       (sign * max(buy_price))::DECIMAL(18, 2) AS cost,
       count(*) AS copies
FROM (SELECT *, if(return_order_ind = 'Y', -1, 1) AS sign FROM report_detail)
GROUP BY customer_order_detail_id, customer_order_id, customer_id, part_id, location_code,
         invoice_date, sign, sourcing
