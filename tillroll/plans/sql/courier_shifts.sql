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
done AS (SELECT * FROM deliveries WHERE delivered AND runner_id IS NOT NULL AND pickup_ts IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN pickup_ts - lag(pickup_ts) OVER (PARTITION BY runner_id ORDER BY pickup_ts) <= INTERVAL 3 HOUR
              THEN 0 ELSE 1 END AS starts
    FROM done
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY runner_id ORDER BY pickup_ts) AS shift FROM flagged)
SELECT runner_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, count(*) AS deliveries,
       coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(duration_min), 0) AS delivery_min
FROM numbered GROUP BY runner_id, shift
