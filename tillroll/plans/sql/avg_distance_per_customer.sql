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
SELECT customer_id, CAST((sign(sum(u)) * CASE WHEN (2 * (abs(sum(u)) - (abs(sum(u)) // (count(*) * 10000)) * (count(*) * 10000))) > (count(*) * 10000) THEN (abs(sum(u)) // (count(*) * 10000)) + 1 WHEN (2 * (abs(sum(u)) - (abs(sum(u)) // (count(*) * 10000)) * (count(*) * 10000))) < (count(*) * 10000) THEN (abs(sum(u)) // (count(*) * 10000)) ELSE (abs(sum(u)) // (count(*) * 10000)) + (abs(sum(u)) // (count(*) * 10000)) % 2 END) AS VARCHAR) || ' km' AS avg_distance
FROM (SELECT o.customer_id,
             CAST(round(CASE WHEN d.delivered THEN coalesce(d.distance_km, 0.0) ELSE 0.0 END * 10000) AS BIGINT) AS u
      FROM customer_orders o JOIN deliveries d USING (order_id))
GROUP BY customer_id
