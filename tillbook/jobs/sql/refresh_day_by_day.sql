-- What each night of a backfill changes, from the day on which each row comes and goes.
-- uses: migrated_report, report_rows, order_change_days
WITH nights AS (
    SELECT day::DATE AS night
    FROM generate_series(DATE '2025-06-26', DATE '2025-06-30', INTERVAL 1 DAY) AS days(day)
), touches AS (
    SELECT customer_order_id, night, own_day IS NOT DISTINCT FROM night AS own_change
    FROM order_change_days JOIN nights ON night IN (own_day, parent_day)
), arrivals AS (
    SELECT customer_order_id, return_order_ind, DATE '0001-01-01' AS came FROM migrated_report
    UNION ALL
    SELECT customer_order_id, return_order_ind, night
    FROM report_rows JOIN touches USING (customer_order_id)
), stays AS (
    SELECT came, (
        SELECT min(night) FROM touches
        WHERE touches.customer_order_id = arrivals.customer_order_id AND night > came
          AND (own_change OR return_order_ind = 'Y')
    ) AS went
    FROM arrivals
)
SELECT night AS business_date,
       (SELECT count(*) FROM touches WHERE touches.night = nights.night) AS affected_orders,
       (SELECT count(*) FROM stays WHERE went = night) AS rows_deleted,
       (SELECT count(*) FROM stays WHERE came = night) AS rows_inserted,
       (SELECT count(*) FROM stays WHERE came <= night AND (went IS NULL OR went > night))
           AS rows_after
FROM nights
