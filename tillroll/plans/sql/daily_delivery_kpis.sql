WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
           CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids,
           order_time
    FROM customer_orders
),
deliveries AS (
    SELECT order_id, runner_id,
           CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) END AS distance_km,
           CASE WHEN NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) THEN TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) END AS duration_min,
           (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered,
           CASE WHEN NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) THEN cancellation END AS cancellation_reason
    FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders)
),
orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS first_order_time, count(*) AS pizzas,
           count(*) FILTER (WHERE len(exclusion_ids) > 0 OR len(extra_ids) > 0) AS changed_pizzas,
           CAST(sum(CASE WHEN n.pizza_id IS NOT NULL THEN coalesce(p.price, 0) ELSE 0 END) AS BIGINT) AS base_revenue,
           count(n.pizza_id) AS named_pizzas
    FROM lines l LEFT JOIN pizza_names n USING (pizza_id) LEFT JOIN pizza_prices p USING (pizza_id)
    GROUP BY order_id
), dispatch AS (
    SELECT order_id, bool_or(delivered) AS delivered,
           sum(CASE WHEN delivered THEN coalesce((sign(CAST(round(distance_km * 10000) AS BIGINT) * 300000) * ((2 * abs(CAST(round(distance_km * 10000) AS BIGINT) * 300000) + (100000000)) // (2 * (100000000)))), 0) ELSE 0 END) AS pay_cents
    FROM deliveries GROUP BY order_id
)
SELECT CAST(o.first_order_time AS DATE) AS order_day, count(*) AS orders, CAST(sum(o.pizzas) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE coalesce(d.delivered, false)) AS delivered_orders,
       count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.delivered) AS cancelled_orders,
       CAST(coalesce(sum(CASE WHEN d.delivered THEN o.base_revenue END), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(CASE WHEN o.named_pizzas > 0 THEN d.pay_cents END), 0) / 100 AS DECIMAL(18,2)) AS courier_pay
FROM orders o LEFT JOIN dispatch d USING (order_id)
WHERE o.first_order_time IS NOT NULL
GROUP BY ALL
