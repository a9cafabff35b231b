WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
           CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids,
           order_time
    FROM customer_orders
),
known AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings),
cheese AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings WHERE topping_name = 'Mozzarella')
SELECT 'line_unknown_pizza' AS check_name,
       (SELECT count(*) FROM customer_orders WHERE pizza_id IS NOT NULL
          AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) AS violations
UNION ALL SELECT 'line_unknown_topping',
       (SELECT count(*) FROM lines, known
        WHERE len(list_filter(list_concat(exclusion_ids, extra_ids),
                  lambda x: NOT list_contains(known.ids, x))) > 0)
UNION ALL SELECT 'order_without_dispatch',
       (SELECT count(DISTINCT order_id) FROM customer_orders
        WHERE order_id NOT IN (SELECT order_id FROM runner_orders))
UNION ALL SELECT 'dispatch_without_lines',
       (SELECT count(DISTINCT order_id) FROM runner_orders
        WHERE order_id NOT IN (SELECT order_id FROM customer_orders))
UNION ALL SELECT 'rating_unknown_order',
       (SELECT count(*) FROM runner_ratings WHERE order_id IS NOT NULL
          AND order_id NOT IN (SELECT order_id FROM runner_orders))
