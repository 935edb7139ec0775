-- Order lines with the unit price that was charged.
SELECT *, if(updated_sale_price > 0, updated_sale_price, sale_price) AS charged_price
FROM order_detail
