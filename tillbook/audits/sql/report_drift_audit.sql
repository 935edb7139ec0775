-- The stored report against a fresh one, per order.
-- uses: migrated_report, report_rows
WITH sides AS (
    SELECT * EXCLUDE (customer_lvl, base_sale_price_of_part) REPLACE (
        total_price::DECIMAL(18, 2) AS total_price, discount::DECIMAL(18, 2) AS discount,
        buy_price::DECIMAL(18, 2) AS buy_price, sale_price::DECIMAL(18, 2) AS sale_price,
        discount_amount::DECIMAL(18, 2) AS discount_amount
    )
    FROM (
        SELECT true AS is_stored, * FROM migrated_report UNION ALL SELECT false, * FROM report_rows
    )
), counted AS (
    SELECT customer_order_id, count(*) FILTER (is_stored) AS stored_rows,
           count(*) FILTER (NOT is_stored) AS fresh_rows,
           count(*) FILTER (is_stored IS NULL) AS equal_rows
    FROM (
        FROM sides
        UNION ALL BY NAME (
            SELECT * EXCLUDE is_stored FROM sides WHERE is_stored
            INTERSECT ALL
            SELECT * EXCLUDE is_stored FROM sides WHERE NOT is_stored
        )
    )
    GROUP BY ALL
)
SELECT customer_order_id,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN fresh_rows = 0 THEN 'surplus'
            WHEN stored_rows = equal_rows AND fresh_rows = equal_rows THEN 'same'
            ELSE 'stale' END AS state,
       stored_rows, fresh_rows, equal_rows
FROM counted
