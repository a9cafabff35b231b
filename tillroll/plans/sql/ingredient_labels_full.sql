WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
           CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids,
           order_time
    FROM customer_orders
),
recipes AS (
    SELECT pizza_id, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS ids FROM pizza_recipes
),
known AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings),
cheese AS (SELECT coalesce(list(topping_id), []::INTEGER[]) AS ids FROM pizza_toppings WHERE topping_name = 'Mozzarella')
SELECT f.order_id,
       f.pizza_name || ': ' || coalesce((
         SELECT string_agg(CASE WHEN c > 1 THEN CAST(c AS VARCHAR) || 'x' || topping_name ELSE topping_name END, ', '
                           ORDER BY lower(topping_name), topping_name)
         FROM (SELECT t.topping_id, t.topping_name, count(*) AS c
               FROM unnest(f.ids) AS u(x) JOIN pizza_toppings t ON t.topping_id = u.x
               GROUP BY ALL)), '') AS ingredients
FROM (SELECT l.order_id, n.pizza_name,
             list_concat(list_filter(coalesce(r.ids, []::INTEGER[]), lambda x: NOT list_contains(l.exclusion_ids, x)),
                         l.extra_ids) AS ids
      FROM lines l JOIN pizza_names n USING (pizza_id) LEFT JOIN recipes r USING (pizza_id)) f
