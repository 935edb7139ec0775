-- Unbroken runs of one price level on a customer's sales.
WITH sales AS (
    SELECT customer_id, invoice_date, upper(trim(customer_lvl, ' ')) AS customer_level,
           row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, customer_order_id)
               AS sale_no
    FROM customer_order
    WHERE return_order_ind = 'N' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
      AND customer_lvl IS NOT NULL
), runs AS (
    SELECT *, sale_no - row_number() OVER (
        PARTITION BY customer_id, customer_level ORDER BY sale_no
    ) AS run
    FROM sales
)
SELECT customer_id, row_number() OVER periods AS period_no, customer_level,
       min(invoice_date) AS valid_from, lead(min(invoice_date)) OVER periods AS valid_to,
       count(*) AS orders
FROM runs
GROUP BY customer_id, customer_level, run
WINDOW periods AS (PARTITION BY customer_id ORDER BY min(sale_no))
