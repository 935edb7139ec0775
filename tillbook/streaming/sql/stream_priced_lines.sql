-- Every line of a known order, priced.
-- uses: charged_lines
SELECT customer_order_detail_id, customer_order_id, invoice_date, return_order_ind,
       charged_price * quantity AS sale_amount, buy_price * quantity AS stock_cost,
       if(return_order_ind = 'Y', 0 - discount, discount) AS discount
FROM charged_lines
JOIN customer_order USING (customer_order_id)
