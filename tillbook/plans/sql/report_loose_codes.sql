-- The report when flags and statuses ignore case and trailing spaces.
-- uses: candidate_rows
SELECT * EXCLUDE (customer_order_detail_id, sourcing, cost_basis, exact, exact_po_no)
FROM candidate_rows
