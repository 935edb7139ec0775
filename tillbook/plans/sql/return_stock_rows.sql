-- Report rows for returns of goods from stock.
-- uses: report_rows
SELECT * FROM report_rows
WHERE return_order_ind = 'Y' AND is_special_order = 'N'
