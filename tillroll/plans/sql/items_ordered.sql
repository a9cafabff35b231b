SELECT count(order_id) AS total_pizzas_ordered FROM customer_orders
