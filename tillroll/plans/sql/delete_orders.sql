WITH expired AS (
    SELECT order_id FROM customer_orders GROUP BY order_id HAVING max(order_time) < TIMESTAMP '2021-01-01 00:00:00'
),
tables AS (
    SELECT 'lines' AS table_name, order_id FROM customer_orders
    UNION ALL SELECT 'dispatches', order_id FROM runner_orders
    UNION ALL SELECT 'ratings', order_id FROM runner_ratings
)
SELECT table_name, count(*) AS rows_before, count(e.order_id) AS rows_deleted, count(*) - count(e.order_id) AS rows_left
FROM tables t LEFT JOIN expired e USING (order_id) GROUP BY table_name
