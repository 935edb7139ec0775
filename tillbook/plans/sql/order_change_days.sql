-- For each order, the day of its last edit and, if it is a return, that of its parent's.
SELECT own.customer_order_id, own.modified_date::DATE AS own_day,
       if(own.return_order_ind = 'Y', parent.modified_date::DATE, NULL) AS parent_day
FROM customer_order own
LEFT JOIN customer_order parent ON parent.customer_order_id = own.parent_customer_order_id
