SELECT 'customer_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (order_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (order_id IS NOT NULL AND NOT false AND NOT false) THEN order_id END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (customer_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (customer_id IS NOT NULL AND NOT false AND NOT false) THEN customer_id END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'pizza_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE pizza_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (pizza_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (pizza_id IS NOT NULL AND NOT false AND NOT false) THEN pizza_id END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE exclusions IS NULL) AS nulls,
       count(*) FILTER (WHERE (exclusions IS NOT NULL AND trim(exclusions) = '')) AS blank,
       count(*) FILTER (WHERE (exclusions IS NOT NULL AND lower(trim(exclusions)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (exclusions IS NOT NULL AND NOT (exclusions IS NOT NULL AND trim(exclusions) = '') AND NOT (exclusions IS NOT NULL AND lower(trim(exclusions)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (exclusions IS NOT NULL AND NOT (exclusions IS NOT NULL AND trim(exclusions) = '') AND NOT (exclusions IS NOT NULL AND lower(trim(exclusions)) IN ('null', 'nan'))) THEN exclusions END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'extras' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE extras IS NULL) AS nulls,
       count(*) FILTER (WHERE (extras IS NOT NULL AND trim(extras) = '')) AS blank,
       count(*) FILTER (WHERE (extras IS NOT NULL AND lower(trim(extras)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (extras IS NOT NULL AND NOT (extras IS NOT NULL AND trim(extras) = '') AND NOT (extras IS NOT NULL AND lower(trim(extras)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (extras IS NOT NULL AND NOT (extras IS NOT NULL AND trim(extras) = '') AND NOT (extras IS NOT NULL AND lower(trim(extras)) IN ('null', 'nan'))) THEN extras END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_time IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (order_time IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (order_time IS NOT NULL AND NOT false AND NOT false) THEN order_time END) AS distinct_present
FROM customer_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (order_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (order_id IS NOT NULL AND NOT false AND NOT false) THEN order_id END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'runner_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE runner_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (runner_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (runner_id IS NOT NULL AND NOT false AND NOT false) THEN runner_id END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'pickup_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE pickup_time IS NULL) AS nulls,
       count(*) FILTER (WHERE (pickup_time IS NOT NULL AND trim(pickup_time) = '')) AS blank,
       count(*) FILTER (WHERE (pickup_time IS NOT NULL AND lower(trim(pickup_time)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (pickup_time IS NOT NULL AND NOT (pickup_time IS NOT NULL AND trim(pickup_time) = '') AND NOT (pickup_time IS NOT NULL AND lower(trim(pickup_time)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (pickup_time IS NOT NULL AND NOT (pickup_time IS NOT NULL AND trim(pickup_time) = '') AND NOT (pickup_time IS NOT NULL AND lower(trim(pickup_time)) IN ('null', 'nan'))) THEN pickup_time END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'distance' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE distance IS NULL) AS nulls,
       count(*) FILTER (WHERE (distance IS NOT NULL AND trim(distance) = '')) AS blank,
       count(*) FILTER (WHERE (distance IS NOT NULL AND lower(trim(distance)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (distance IS NOT NULL AND NOT (distance IS NOT NULL AND trim(distance) = '') AND NOT (distance IS NOT NULL AND lower(trim(distance)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (distance IS NOT NULL AND NOT (distance IS NOT NULL AND trim(distance) = '') AND NOT (distance IS NOT NULL AND lower(trim(distance)) IN ('null', 'nan'))) THEN distance END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'duration' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE duration IS NULL) AS nulls,
       count(*) FILTER (WHERE (duration IS NOT NULL AND trim(duration) = '')) AS blank,
       count(*) FILTER (WHERE (duration IS NOT NULL AND lower(trim(duration)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (duration IS NOT NULL AND NOT (duration IS NOT NULL AND trim(duration) = '') AND NOT (duration IS NOT NULL AND lower(trim(duration)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (duration IS NOT NULL AND NOT (duration IS NOT NULL AND trim(duration) = '') AND NOT (duration IS NOT NULL AND lower(trim(duration)) IN ('null', 'nan'))) THEN duration END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_orders' AS table_name, 'cancellation' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE cancellation IS NULL) AS nulls,
       count(*) FILTER (WHERE (cancellation IS NOT NULL AND trim(cancellation) = '')) AS blank,
       count(*) FILTER (WHERE (cancellation IS NOT NULL AND lower(trim(cancellation)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (cancellation IS NOT NULL AND NOT (cancellation IS NOT NULL AND trim(cancellation) = '') AND NOT (cancellation IS NOT NULL AND lower(trim(cancellation)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (cancellation IS NOT NULL AND NOT (cancellation IS NOT NULL AND trim(cancellation) = '') AND NOT (cancellation IS NOT NULL AND lower(trim(cancellation)) IN ('null', 'nan'))) THEN cancellation END) AS distinct_present
FROM runner_orders
UNION ALL
SELECT 'runner_ratings' AS table_name, 'rating_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE rating_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (rating_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (rating_id IS NOT NULL AND NOT false AND NOT false) THEN rating_id END) AS distinct_present
FROM runner_ratings
UNION ALL
SELECT 'runner_ratings' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (order_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (order_id IS NOT NULL AND NOT false AND NOT false) THEN order_id END) AS distinct_present
FROM runner_ratings
UNION ALL
SELECT 'runner_ratings' AS table_name, 'runner_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE runner_id IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (runner_id IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (runner_id IS NOT NULL AND NOT false AND NOT false) THEN runner_id END) AS distinct_present
FROM runner_ratings
UNION ALL
SELECT 'runner_ratings' AS table_name, 'rating' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS nulls,
       count(*) FILTER (WHERE false) AS blank,
       count(*) FILTER (WHERE false) AS null_text,
       count(*) FILTER (WHERE (rating IS NOT NULL AND NOT false AND NOT false)) AS present,
       count(DISTINCT CASE WHEN (rating IS NOT NULL AND NOT false AND NOT false) THEN rating END) AS distinct_present
FROM runner_ratings
UNION ALL
SELECT 'runner_ratings' AS table_name, 'rating_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE rating_date IS NULL) AS nulls,
       count(*) FILTER (WHERE (rating_date IS NOT NULL AND trim(rating_date) = '')) AS blank,
       count(*) FILTER (WHERE (rating_date IS NOT NULL AND lower(trim(rating_date)) IN ('null', 'nan'))) AS null_text,
       count(*) FILTER (WHERE (rating_date IS NOT NULL AND NOT (rating_date IS NOT NULL AND trim(rating_date) = '') AND NOT (rating_date IS NOT NULL AND lower(trim(rating_date)) IN ('null', 'nan')))) AS present,
       count(DISTINCT CASE WHEN (rating_date IS NOT NULL AND NOT (rating_date IS NOT NULL AND trim(rating_date) = '') AND NOT (rating_date IS NOT NULL AND lower(trim(rating_date)) IN ('null', 'nan'))) THEN rating_date END) AS distinct_present
FROM runner_ratings
