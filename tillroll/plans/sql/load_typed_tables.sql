SELECT 'diner_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM diner_sales
UNION ALL SELECT 'diner_menu', count(*) FROM diner_menu
UNION ALL SELECT 'diner_members', count(*) FROM diner_members
UNION ALL SELECT 'customer_orders', count(*) FROM customer_orders
UNION ALL SELECT 'runner_orders', count(*) FROM runner_orders
UNION ALL SELECT 'runners', count(*) FROM runners
UNION ALL SELECT 'runner_ratings', count(*) FROM runner_ratings
UNION ALL SELECT 'pizza_names', count(*) FROM pizza_names
UNION ALL SELECT 'pizza_recipes', count(*) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', count(*) FROM pizza_toppings
UNION ALL SELECT 'pizza_prices', count(*) FROM pizza_prices
