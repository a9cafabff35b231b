SELECT order_id, count(DISTINCT order_time) AS distinct_times, min(order_time) AS earliest_order_time,
       max(order_time) AS latest_order_time, count(*) AS lines
FROM customer_orders GROUP BY order_id HAVING count(DISTINCT order_time) >= 2
