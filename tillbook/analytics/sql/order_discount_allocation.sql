-- Header discounts spread over lines by the largest remainder method.
-- uses: charged_lines
WITH amounts AS (
    SELECT customer_order_detail_id, customer_order_id,
           (charged_price * quantity)::DECIMAL(18, 2) AS line_amount,
           (line_amount * 100)::HUGEINT AS weight,
           (discount_amount::DECIMAL(18, 2) * 100)::HUGEINT AS cents
    FROM charged_lines
    JOIN customer_order USING (customer_order_id)
    WHERE weight > 0 AND cents > 0
), shares AS (
    SELECT *, cents * weight // sum(weight) OVER whole AS portion,
           cents * weight % sum(weight) OVER whole AS remainder
    FROM amounts
    WINDOW whole AS (PARTITION BY customer_order_id)
)
SELECT customer_order_detail_id, customer_order_id, line_amount,
       ((portion + (
           row_number() OVER (whole ORDER BY remainder DESC, customer_order_detail_id)
           <= cents - sum(portion) OVER whole
       )::INT)::BIGINT * 0.01)::DECIMAL(18, 2) AS allocated_discount
FROM shares
WINDOW whole AS (PARTITION BY customer_order_id)
