-- Rows, nulls and longest text of every source column.
WITH measured AS (
    SELECT 'customer_order' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM customer_order
    UNION ALL BY NAME
    SELECT 'order_detail' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM order_detail
    UNION ALL BY NAME
    SELECT 'order_delivery' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM order_delivery
    UNION ALL BY NAME
    SELECT 'part_stock' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM part_stock
    UNION ALL BY NAME
    SELECT 'code_lookup' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM code_lookup
    UNION ALL BY NAME
    SELECT 'special_order' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM special_order
    UNION ALL BY NAME
    SELECT 'po_line' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM po_line
    UNION ALL BY NAME
    SELECT 'po_invoice_detail' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM po_invoice_detail
    UNION ALL BY NAME
    SELECT 'store_transfer' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM store_transfer
    UNION ALL BY NAME
    SELECT 'ipo_line' AS table_name,
           [count(*), count(COLUMNS(*)),
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))] AS "\0"
    FROM ipo_line
)
SELECT table_name, column_name, totals[1] AS row_count, totals[1] - totals[2] AS null_count,
       totals[3]::INT AS max_length
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE totals)
