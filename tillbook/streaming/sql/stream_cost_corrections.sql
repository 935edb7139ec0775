-- The purchase rows once all invoices are in.
-- uses: sale_purchase_rows, return_purchase_rows
SELECT * FROM sale_purchase_rows
UNION ALL
SELECT * FROM return_purchase_rows
