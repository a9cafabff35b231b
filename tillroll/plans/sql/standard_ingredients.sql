WITH recipes AS (
    SELECT pizza_id, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS ids FROM pizza_recipes
)
SELECT r.pizza_id, n.pizza_name,
       coalesce((SELECT string_agg(t.topping_name, ', ' ORDER BY i)
                 FROM range(1, len(r.ids) + 1) AS g(i) JOIN pizza_toppings t ON t.topping_id = r.ids[i]), '') AS standard_toppings
FROM recipes r JOIN pizza_names n USING (pizza_id)
