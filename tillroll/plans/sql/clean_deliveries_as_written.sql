SELECT order_id, runner_id,
       CASE WHEN (pickup_time IS NULL OR pickup_time IN ('', 'null')) THEN '00:00:00' ELSE pickup_time END AS pickup_time,
       CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null')) THEN 'Not Applicable' ELSE cancellation END AS cancellation,
       CASE WHEN (distance IS NULL OR distance IN ('', 'null')) THEN 0.0 ELSE TRY_CAST(regexp_replace(trim(distance), '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_numeric,
       CASE WHEN (duration IS NULL OR duration IN ('', 'null')) THEN 0.0 ELSE TRY_CAST(regexp_replace(trim(duration), '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_numeric
FROM runner_orders
