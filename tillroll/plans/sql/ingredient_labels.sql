WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids,
           CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids,
           order_time
    FROM customer_orders
),
recipes AS (
    SELECT pizza_id, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS ids FROM pizza_recipes
)
SELECT l.order_id,
       CASE WHEN len(e.entries) > 0
            THEN coalesce(n.pizza_name, '') || ': ' || array_to_string(list_sort(e.entries), ', ') || ', ' END AS final_order_ingredients
FROM lines l
LEFT JOIN pizza_names n USING (pizza_id)
LEFT JOIN recipes r USING (pizza_id),
LATERAL (SELECT coalesce(list(CASE WHEN list_contains(coalesce(r.ids, []::INTEGER[]), t.topping_id) THEN '2x' ELSE '' END
                              || t.topping_name), []) AS entries
         FROM unnest(l.extra_ids) AS u(x) JOIN pizza_toppings t ON t.topping_id = u.x) e
