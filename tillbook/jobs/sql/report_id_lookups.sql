-- Report rows of the customers and parent orders of the business date's returns.
-- uses: report_rows
WITH requests AS (
    FROM customer_order WHERE return_order_ind = 'Y' AND modified_date::DATE = DATE '2025-06-30'
)
SELECT 'customer' AS lookup_by, * FROM report_rows
WHERE customer_id IN (SELECT customer_id FROM requests)
UNION ALL
SELECT 'order', * FROM report_rows
WHERE customer_order_id IN (SELECT parent_customer_order_id FROM requests)
