SELECT CAST(hour(order_time) AS INTEGER) AS hours, count(*) AS total_pizzas
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY ALL
