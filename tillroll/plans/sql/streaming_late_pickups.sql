WITH deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_km,
           CASE WHEN NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_min,
           (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered,
           CASE WHEN NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) THEN cancellation END AS cancellation_reason
    FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)
), ordered AS (
    SELECT order_id, min(order_time) AS first_order_time FROM customer_orders
    GROUP BY order_id HAVING min(order_time) IS NOT NULL
), dispatched AS (
    SELECT order_id, min(pickup_ts) FILTER (delivered) AS first_pickup_ts FROM deliveries GROUP BY order_id
), waits AS (
    SELECT o.order_id, CASE WHEN d.order_id IS NULL THEN 'not dispatched' ELSE 'late' END AS problem,
           first_order_time, first_pickup_ts,
           date_diff('microsecond', first_order_time, first_pickup_ts) / 60000000.0::DOUBLE AS wait_minutes
    FROM ordered o LEFT JOIN dispatched d USING (order_id)
)
SELECT * FROM waits WHERE problem = 'not dispatched' OR wait_minutes > 60
