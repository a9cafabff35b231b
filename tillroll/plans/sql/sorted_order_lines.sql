SELECT * FROM customer_orders ORDER BY order_id, order_time NULLS LAST
