WITH deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_km,
           CASE WHEN NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_min,
           (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered,
           CASE WHEN NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) THEN cancellation END AS cancellation_reason
    FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)
)
SELECT CAST(coalesce(sum(s.sales * 100 - coalesce((sign(CAST(round(distance_km * 10000) AS BIGINT) * 300000) * ((2 * abs(CAST(round(distance_km * 10000) AS BIGINT) * 300000) + (100000000)) // (2 * (100000000)))), 0)), 0) / 100 AS DECIMAL(18,2)) AS total_profit
FROM deliveries d
JOIN (SELECT o.order_id, sum(coalesce(p.price, 0)) AS sales
      FROM customer_orders o JOIN pizza_names n USING (pizza_id) LEFT JOIN pizza_prices p USING (pizza_id)
      GROUP BY o.order_id) s USING (order_id)
WHERE d.delivered
