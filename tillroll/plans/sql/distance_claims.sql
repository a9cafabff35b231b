WITH deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_km,
           CASE WHEN NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_min,
           (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered,
           CASE WHEN NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) THEN cancellation END AS cancellation_reason
    FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)
),
customers AS (SELECT order_id, min(customer_id) AS customer_id FROM customer_orders GROUP BY order_id),
claims AS (
    SELECT d.*, c.customer_id FROM deliveries d JOIN customers c USING (order_id)
    WHERE delivered AND distance_km IS NOT NULL AND customer_id <> 7000000000
),
usual AS (
    SELECT customer_id, count(*) AS claims, median(distance_km::DECIMAL(28, 10)) AS usual_km FROM claims GROUP BY customer_id
)
SELECT order_id, runner_id, customer_id, distance_km, usual_km::DOUBLE AS usual_km,
       (distance_km - usual_km::DOUBLE) * 0.30::DOUBLE AS excess_pay
FROM claims JOIN usual USING (customer_id)
WHERE claims >= 5 AND distance_km::DECIMAL(28, 10) > 2 * usual_km
