WITH lines AS (
    SELECT row_number() OVER (ORDER BY order_time NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
                              pizza_id NULLS LAST, exclusions NULLS LAST, extras NULLS LAST) AS unique_row_id,
           order_id, pizza_id, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS exclusion_ids, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null', 'nan')) THEN []::INTEGER[] ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), lambda x: x IS NOT NULL) END AS extra_ids
    FROM customer_orders
),
labelled AS (
    SELECT l.*,
           (SELECT string_agg(t.topping_name, ', ' ORDER BY i) FROM range(1, len(l.exclusion_ids) + 1) AS g(i)
              JOIN pizza_toppings t ON t.topping_id = l.exclusion_ids[i]) AS exclusions_list,
           (SELECT string_agg(t.topping_name, ', ' ORDER BY i) FROM range(1, len(l.extra_ids) + 1) AS g(i)
              JOIN pizza_toppings t ON t.topping_id = l.extra_ids[i]) AS extras_list
    FROM lines l
)
SELECT l.unique_row_id, l.order_id, n.pizza_name, l.exclusions_list, l.extras_list,
       CASE WHEN l.exclusions_list IS NOT NULL AND l.extras_list IS NOT NULL
              THEN 'Exclude ' || l.exclusions_list || ' - Extra ' || l.extras_list
            WHEN l.exclusions_list IS NOT NULL THEN 'Exclude ' || l.exclusions_list
            WHEN l.extras_list IS NOT NULL THEN 'Extra ' || l.extras_list END AS order_item_information
FROM labelled l LEFT JOIN pizza_names n USING (pizza_id)
