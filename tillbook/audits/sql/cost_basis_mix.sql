-- Reported cost by the price it rests on.
-- uses: report_detail
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, return_order_ind, cost_basis,
       count(*) AS report_rows, count(*) - count(buy_price) AS uncosted_rows,
       coalesce(sum(buy_price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS buy_amount
FROM report_detail
GROUP BY ALL
