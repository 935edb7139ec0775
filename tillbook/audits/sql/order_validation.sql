-- Each rule that an order breaks.
WITH checked AS (
    SELECT customer_order_id,
           coalesce(return_order_ind, '') NOT IN ('Y', 'N') AS return_flag,
           coalesce(is_special_order, '') NOT IN ('Y', 'N') AS special_flag,
           return_order_ind = 'N' AND is_special_order = 'Y'
               AND coalesce(own.action_type, '') NOT IN ('P', 'I') AS action_type,
           NOT EXISTS (FROM code_lookup WHERE kind = 'order_status' AND code_id = order_status_id)
               AS status,
           NOT EXISTS (FROM code_lookup WHERE kind = 'location' AND code_id = location_id)
               AS location,
           own.modified_date IS NULL AS modified_date,
           return_order_ind = 'Y' AND NOT EXISTS (
               FROM customer_order WHERE customer_order_id = own.parent_customer_order_id
           ) AS parent,
           NOT EXISTS (FROM order_detail WHERE customer_order_id = own.customer_order_id) AS lines,
           NOT EXISTS (FROM order_delivery WHERE customer_order_id = own.customer_order_id)
               AS delivery
    FROM customer_order own
)
SELECT customer_order_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE customer_order_id) INTO NAME rule_name VALUE broken)
WHERE broken
