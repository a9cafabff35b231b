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
SELECT printf('%02d:%02d:%02d', (hi) // 3600, ((hi) // 60) % 60, (hi) % 60) AS latest_delivery_time, printf('%02d:%02d:%02d', (lo) // 3600, ((lo) // 60) % 60, (lo) % 60) AS earliest_delivery_time, printf('%02d:%02d:%02d', (hi - lo) // 3600, ((hi - lo) // 60) % 60, (hi - lo) % 60) AS difference_time
FROM (SELECT max(e) AS hi, min(e) AS lo FROM (
  SELECT (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts)
          + CAST(floor(duration_min * 60) AS BIGINT)) % 86400 AS e
  FROM deliveries WHERE pickup_ts IS NOT NULL AND duration_min IS NOT NULL))
