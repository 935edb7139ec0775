-- Daily sales per store on a gapless calendar, with moving totals.
-- uses: reportable_orders
WITH daily AS (
    SELECT code_id AS location_id, invoice_day,
           coalesce(sum(total_price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS day_total
    FROM (
        SELECT code_id, DATE '2025-01-01' + unnest(range(181))::INT AS invoice_day
        FROM code_lookup
        WHERE kind = 'location'
    )
    LEFT JOIN (FROM reportable_orders WHERE return_order_ind = 'N') sale
           ON sale.location_id = code_id AND invoice_date::DATE = invoice_day
    GROUP BY code_id, invoice_day
)
SELECT *, (sum(day_total) OVER (store ROWS 6 PRECEDING))::DECIMAL(18, 2) AS trailing_week,
       (sum(day_total) OVER (
           PARTITION BY location_id, month(invoice_day) ORDER BY invoice_day
       ))::DECIMAL(18, 2) AS month_to_date,
       lag(day_total, 7) OVER store AS week_before
FROM daily
WINDOW store AS (PARTITION BY location_id ORDER BY invoice_day)
