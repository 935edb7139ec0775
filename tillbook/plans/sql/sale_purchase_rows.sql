-- Report rows for sales of goods bought from a vendor.
-- uses: report_rows
SELECT * FROM report_rows
WHERE return_order_ind = 'N' AND is_special_order = 'Y' AND action_type = 'P'
