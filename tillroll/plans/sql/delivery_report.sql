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
flagged AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(rating_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(rating_date, '%d-%m-%Y') AS DATE) END AS parsed_date,
           rating_id IS NOT NULL AND count(*) OVER (PARTITION BY rating_id) > 1 AS dup
    FROM runner_ratings r
), valid_ratings AS (
    SELECT rating_id, order_id, runner_id, rating, parsed_date AS rating_date
    FROM flagged
    WHERE rating_id IS NOT NULL AND order_id IS NOT NULL AND runner_id IS NOT NULL
      AND (rating IS NULL OR rating BETWEEN 1 AND 5)
      AND (rating_date IS NULL OR parsed_date IS NOT NULL)
      AND NOT dup
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_ts, duration_mins, distance_km,
       CAST((sign(CAST(epoch(pickup_ts) - epoch(order_time) AS BIGINT)) * ((2 * abs(CAST(epoch(pickup_ts) - epoch(order_time) AS BIGINT)) + (60)) // (2 * (60)))) AS INTEGER) AS time_to_pickup_mins,
       CAST(round_even(CASE WHEN duration_mins <> 0 THEN distance_km / (duration_mins / 60) END, 0) AS INTEGER) AS avg_speed_kmph,
       total_pizzas
FROM (SELECT o.customer_id, o.order_id, d.runner_id, v.rating, o.order_time, d.pickup_ts,
             d.duration_min AS duration_mins, d.distance_km, count(DISTINCT o.pizza_id) AS total_pizzas
      FROM customer_orders o JOIN deliveries d ON d.order_id = o.order_id AND d.delivered
      LEFT JOIN valid_ratings v ON v.order_id = o.order_id
      GROUP BY ALL)
