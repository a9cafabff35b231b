SELECT dayname(order_time) AS day, count(*) AS total_pizzas
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY ALL ORDER BY min(order_time)
