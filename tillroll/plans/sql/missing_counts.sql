SELECT 'customer_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM customer_orders
UNION ALL SELECT 'customer_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count FROM customer_orders
UNION ALL SELECT 'customer_orders' AS table_name, 'pizza_id' AS column_name, count(*) FILTER (WHERE pizza_id IS NULL) AS missing_count FROM customer_orders
UNION ALL SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, count(*) FILTER (WHERE (exclusions IS NULL OR exclusions IN ('', 'null'))) AS missing_count FROM customer_orders
UNION ALL SELECT 'customer_orders' AS table_name, 'extras' AS column_name, count(*) FILTER (WHERE (extras IS NULL OR extras IN ('', 'null'))) AS missing_count FROM customer_orders
UNION ALL SELECT 'customer_orders' AS table_name, 'order_time' AS column_name, count(*) FILTER (WHERE order_time IS NULL) AS missing_count FROM customer_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing_count FROM runner_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'runner_id' AS column_name, count(*) FILTER (WHERE runner_id IS NULL) AS missing_count FROM runner_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'pickup_time' AS column_name, count(*) FILTER (WHERE (pickup_time IS NULL OR pickup_time IN ('', 'null'))) AS missing_count FROM runner_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'distance' AS column_name, count(*) FILTER (WHERE (distance IS NULL OR distance IN ('', 'null'))) AS missing_count FROM runner_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'duration' AS column_name, count(*) FILTER (WHERE (duration IS NULL OR duration IN ('', 'null'))) AS missing_count FROM runner_orders
UNION ALL SELECT 'runner_orders' AS table_name, 'cancellation' AS column_name, count(*) FILTER (WHERE (cancellation IS NULL OR cancellation IN ('', 'null'))) AS missing_count FROM runner_orders
