WITH deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_km,
           CASE WHEN NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_min,
           (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered,
           CASE WHEN NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) THEN cancellation END AS cancellation_reason
    FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)
), busy AS (
    SELECT pickup_ts, pickup_ts + to_microseconds(CAST(duration_min * 60000000 AS BIGINT)) AS arrival
    FROM deliveries WHERE delivered AND pickup_ts IS NOT NULL AND duration_min > 0
), changes AS (
    SELECT pickup_ts AS moment, 1 AS change FROM busy UNION ALL SELECT arrival, -1 FROM busy
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way, count(*) FILTER (change = 1) AS started
    FROM changes GROUP BY moment
)
SELECT moment::DATE AS pickup_date, CAST(sum(started) AS BIGINT) AS deliveries,
       CAST(max(under_way) AS BIGINT) AS peak_under_way, arg_min(moment, (-under_way, moment)) AS peak_time
FROM levels WHERE started > 0 GROUP BY 1
