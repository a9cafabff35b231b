SELECT order_id, customer_id, pizza_id,
       CASE WHEN (exclusions IS NULL OR exclusions IN ('', 'null')) THEN '0' ELSE exclusions END AS exclusions,
       CASE WHEN (extras IS NULL OR extras IN ('', 'null')) THEN '0' ELSE extras END AS extras,
       order_time
FROM customer_orders
