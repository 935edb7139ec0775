-- Sales and returns per customer with a running balance.
-- uses: reportable_orders
SELECT customer_order_id, customer_id, row_number() OVER account AS entry_no, invoice_date,
       coalesce(if(return_order_ind = 'Y', -1, 1) * total_price, 0)::DECIMAL(18, 2) AS amount,
       (sum(amount) OVER account)::DECIMAL(18, 2) AS balance
FROM reportable_orders
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND return_order_ind IN ('Y', 'N')
WINDOW account AS (PARTITION BY customer_id ORDER BY invoice_date, customer_order_id)
