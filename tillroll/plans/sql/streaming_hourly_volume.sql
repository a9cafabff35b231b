SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS total_pizzas
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY ALL
