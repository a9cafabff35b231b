SELECT order_id, runner_id, pickup_time, cancellation,
       TRY_CAST(regexp_replace(trim(distance), '[^0-9.]', '', 'g') AS DOUBLE) AS distance_numeric,
       TRY_CAST(regexp_replace(trim(duration), '[^0-9.]', '', 'g') AS DOUBLE) AS duration_numeric
FROM runner_orders
