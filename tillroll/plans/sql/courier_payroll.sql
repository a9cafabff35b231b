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
SELECT runner_id,
       pickup_ts::DATE - CAST(((datediff('day', DATE '2021-01-01', pickup_ts::DATE) % 7) + 7) % 7 AS INTEGER) AS pay_week,
       count(*) AS deliveries, count(*) - count(distance_km) AS unmeasured,
       coalesce(sum(distance_km), 0) AS distance_km,
       CAST(round(coalesce(sum(CAST(distance_km AS DECIMAL(24,8))), 0) * 0.30, 2) AS DECIMAL(18,2)) AS pay
FROM deliveries
WHERE delivered AND pickup_ts IS NOT NULL AND runner_id IN (SELECT runner_id FROM runners)
GROUP BY ALL
