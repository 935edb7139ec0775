-- The report's rows, each with its order line, sourcing and cost basis.
-- uses: candidate_rows
SELECT * EXCLUDE (exact, exact_po_no) REPLACE (exact_po_no AS po_no)
FROM candidate_rows
WHERE exact
