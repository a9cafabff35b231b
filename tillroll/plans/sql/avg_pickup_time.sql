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
waits AS (
    SELECT p.runner_id, p.order_id, CAST(epoch(p.pickup_ts) - epoch(e.t) AS BIGINT) AS s
    FROM (SELECT runner_id, order_id, min(pickup_ts) AS pickup_ts FROM deliveries
          WHERE pickup_ts IS NOT NULL GROUP BY ALL) p
    JOIN (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id) e USING (order_id)
    WHERE e.t IS NOT NULL
)
SELECT runner_id, CAST((sign(sum(h)) * ((2 * abs(sum(h)) + (count(*))) // (2 * (count(*))))) / 100 AS DECIMAL(18,2)) AS avg_pickup_time_mins
FROM (SELECT runner_id, (sign(s * 100) * ((2 * abs(s * 100) + (60)) // (2 * (60)))) AS h FROM waits)
GROUP BY runner_id
