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
SELECT r.runner_id, r.registration_date,
       coalesce(v.dispatches, 0) AS dispatches, coalesce(v.delivered, 0) AS delivered,
       CASE WHEN coalesce(v.dispatches, 0) > 0 THEN v.delivered * 100.0 / v.dispatches END AS success_pct,
       w.avg_pickup_minutes, v.avg_speed_kmph,
       coalesce(g.ratings, 0) AS ratings, g.avg_rating
FROM runners r
LEFT JOIN (SELECT runner_id, count(*) AS dispatches, count(*) FILTER (WHERE delivered) AS delivered,
                  avg(CASE WHEN delivered THEN CASE WHEN duration_min <> 0 THEN distance_km / (duration_min / 60) END END) AS avg_speed_kmph
           FROM deliveries GROUP BY runner_id) v USING (runner_id)
LEFT JOIN (SELECT runner_id, avg(s / 60.0) AS avg_pickup_minutes FROM waits GROUP BY runner_id) w USING (runner_id)
LEFT JOIN (SELECT runner_id, count(rating) AS ratings, avg(rating) AS avg_rating FROM valid_ratings GROUP BY runner_id) g USING (runner_id)
