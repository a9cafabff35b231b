SELECT o.customer_id, n.pizza_name, count(*) AS total_pizza
FROM customer_orders o JOIN pizza_names n USING (pizza_id)
GROUP BY ALL
