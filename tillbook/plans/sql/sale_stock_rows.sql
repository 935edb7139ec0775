-- Report rows for sales of goods from stock.
-- uses: report_rows
SELECT * FROM report_rows
WHERE return_order_ind = 'N' AND is_special_order = 'N'
