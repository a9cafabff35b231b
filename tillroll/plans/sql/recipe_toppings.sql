WITH recipes AS (
    SELECT pizza_id, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS ids FROM pizza_recipes
)
SELECT pizza_id, CAST(i AS INTEGER) AS position, ids[i] AS topping_id
FROM recipes, range(1, len(ids) + 1) AS r(i)
