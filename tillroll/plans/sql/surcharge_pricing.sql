WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
           CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids,
           order_time
    FROM customer_orders
),
known AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings),
cheese AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings WHERE topping_name = 'Mozzarella')
SELECT order_id, pizza_name, base_price, has_cheese, CAST(base_price + has_cheese AS INTEGER) AS total_price FROM (
  SELECT l.order_id, n.pizza_name, CAST(coalesce(p.price, 0) AS INTEGER) AS base_price,
         CAST(len(list_filter(l.extra_ids, lambda x: list_contains(cheese.ids, x))) > 0 AS INTEGER) AS has_cheese
  FROM lines l JOIN pizza_names n USING (pizza_id) LEFT JOIN pizza_prices p USING (pizza_id), cheese
)
