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
       CASE WHEN dn > 0 THEN CAST((sign(ds) * CASE WHEN (2 * (abs(ds) - (abs(ds) // (dn * 10000)) * (dn * 10000))) > (dn * 10000) THEN (abs(ds) // (dn * 10000)) + 1 WHEN (2 * (abs(ds) - (abs(ds) // (dn * 10000)) * (dn * 10000))) < (dn * 10000) THEN (abs(ds) // (dn * 10000)) ELSE (abs(ds) // (dn * 10000)) + (abs(ds) // (dn * 10000)) % 2 END) AS VARCHAR) || ' km' END AS distance_km,
       CASE WHEN mn > 0 THEN CAST((sign(ms) * CASE WHEN (2 * (abs(ms) - (abs(ms) // (mn * 10000)) * (mn * 10000))) > (mn * 10000) THEN (abs(ms) // (mn * 10000)) + 1 WHEN (2 * (abs(ms) - (abs(ms) // (mn * 10000)) * (mn * 10000))) < (mn * 10000) THEN (abs(ms) // (mn * 10000)) ELSE (abs(ms) // (mn * 10000)) + (abs(ms) // (mn * 10000)) % 2 END) AS VARCHAR) || ' minutes' END AS duration_in_minutes,
       CASE WHEN mn > 0 THEN printf('%d.%02d', (sign(ms * 100) * ((2 * abs(ms * 100) + (mn * 600000)) // (2 * (mn * 600000)))) // 100,
                                    (sign(ms * 100) * ((2 * abs(ms * 100) + (mn * 600000)) // (2 * (mn * 600000)))) % 100) || ' hours' END AS duration_in_hours,
       CAST(CAST(round_even(sp, 0) AS BIGINT) AS VARCHAR) || ' km' AS avg_speed_kmph
FROM (SELECT runner_id,
             sum(CAST(round(distance_km * 10000) AS BIGINT)) AS ds, count(distance_km) AS dn,
             sum(CAST(round(duration_min * 10000) AS BIGINT)) AS ms, count(duration_min) AS mn,
             avg(CASE WHEN duration_min <> 0 THEN distance_km / (duration_min / 60) END) AS sp
      FROM deliveries WHERE delivered GROUP BY runner_id)
