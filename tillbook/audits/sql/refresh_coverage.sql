-- Orders due on each business day, and whether its run finished.
-- uses: refreshed_days, order_change_days
SELECT business_date, refreshed,
       (SELECT count(*) FROM order_change_days WHERE own_day = business_date) AS modified_orders,
       (SELECT count(*) FROM order_change_days
        WHERE parent_day = business_date AND own_day IS DISTINCT FROM parent_day)
           AS dependent_returns
FROM refreshed_days
